SELECT ticker, date, "real" / adj_close - 1 AS upside
FROM history_build
WHERE "real" IS NOT NULL AND adj_close > 0
