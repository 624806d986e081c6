WITH marked AS (
    SELECT ticker, date, b.ticker IS NOT NULL AS has_bar,
           p.dividends <> 0 AND a.dividends IS NULL AS repeats,
           count(b.ticker) OVER (PARTITION BY ticker ORDER BY date) AS bars_so_far
    FROM panel_build p
    LEFT JOIN bars_ingest b USING (ticker, date)
    LEFT JOIN actions_ingest a USING (ticker, date)
)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, count(*) AS n_rows,
       max(date) = (SELECT max(date) FROM trading_calendar) AS open_ended,
       count(*) FILTER (repeats) AS repeated_dividends
FROM marked
WHERE bars_so_far > 0 AND NOT has_bar
GROUP BY ticker, bars_so_far
