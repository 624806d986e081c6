WITH slots AS (
    SELECT ticker, unnest((SELECT list(date) FROM trading_calendar)) AS date
    FROM (SELECT DISTINCT ticker FROM history_build)
)
SELECT ticker, date,
       last_value(dividends IGNORE NULLS) OVER w AS dividends,
       last_value(splits IGNORE NULLS) OVER w AS splits,
       last_value(open IGNORE NULLS) OVER w AS open,
       last_value(high IGNORE NULLS) OVER w AS high,
       last_value(low IGNORE NULLS) OVER w AS low,
       last_value(close IGNORE NULLS) OVER w AS close,
       last_value(adj_close IGNORE NULLS) OVER w AS adj_close,
       last_value(volume IGNORE NULLS) OVER w AS volume,
       (date - DATE '1899-12-30')::INT AS date_num
FROM slots LEFT JOIN history_build USING (ticker, date)
WINDOW w AS (PARTITION BY ticker ORDER BY date)
