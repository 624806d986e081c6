WITH observations AS (
    SELECT DISTINCT ticker, obs_id, date AS observed, if(isfinite(value), value, NULL) AS value
    FROM ticker_series
    WHERE frequency = 'month' AND date IS NOT NULL AND ticker IN (SELECT ticker FROM universe)
)
SELECT coalesce(b.ticker, o.ticker) AS ticker, date, close, obs_id, observed, value
FROM bars_ingest b FULL JOIN observations o
    ON b.ticker = o.ticker
   AND date_trunc('month', date) = date_trunc('month', observed) + INTERVAL 1 MONTH
