WITH priced AS (
    SELECT ticker, arg_max(adj_close, date) AS close_last, max(date) AS priced_on
    FROM history_build
    WHERE adj_close IS NOT NULL
    GROUP BY ticker
)
SELECT ticker, close_last, priced_on, (SELECT max(date) FROM trading_calendar) AS predict_date,
       if(priced_on IS NULL, NULL,
          (SELECT count(*) FROM trading_calendar WHERE date > priced_on)) AS stale_rows
FROM (SELECT DISTINCT ticker FROM universe WHERE ticker IS NOT NULL)
LEFT JOIN priced USING (ticker)
