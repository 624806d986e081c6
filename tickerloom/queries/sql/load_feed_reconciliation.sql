WITH days AS (
    SELECT ticker, date, abs(l.close - f.close) AS distance,
           CASE WHEN f.ticker IS NULL THEN 'loaded'
                WHEN l.ticker IS NULL THEN 'feed'
                WHEN distance <= 1e-9 OR coalesce(l.close, f.close) IS NULL THEN 'equal'
                ELSE 'different' END AS kind
    FROM csv_upsert l FULL JOIN bars_ingest f USING (ticker, date)
)
SELECT ticker, count(*) FILTER (kind = 'loaded') AS only_loaded,
       count(*) FILTER (kind = 'feed') AS only_feed, count(*) FILTER (kind = 'equal') AS n_equal,
       count(*) FILTER (kind = 'different') AS n_different, max(distance) AS max_difference,
       min(date) FILTER (kind = 'different') AS first_different
FROM days
GROUP BY ticker
