WITH peaks AS (
    SELECT ticker, date, adj_close,
           if(count(adj_close) OVER ahead = 250, max(adj_close) OVER ahead, NULL) AS "real"
    FROM adjusted_close
    WINDOW ahead AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN CURRENT ROW AND 249 FOLLOWING)
)
SELECT date, dividends, splits, open, high, low, close, adj_close, volume, "real", ticker
FROM bars_ingest JOIN peaks USING (ticker, date) FULL JOIN actions_ingest USING (ticker, date)
