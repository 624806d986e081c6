WITH downloads AS (
    SELECT 'bars' AS feed, bar_id AS row_id, ticker, market_time, date, fetched_at FROM dated_bars
    UNION
    SELECT 'actions', action_id, ticker, market_time, date, fetched_at FROM dated_actions
), judged AS (
    SELECT *,
           first_value(row_id) OVER (
               PARTITION BY feed, ticker, date ORDER BY fetched_at DESC, row_id DESC) AS kept_id,
           CASE WHEN date IS NULL THEN 'bad_date'
                WHEN NOT EXISTS (SELECT 1 FROM universe u WHERE u.ticker = d.ticker) THEN 'unlisted'
                WHEN feed = 'bars' AND date < DATE '1980-01-01' THEN 'before_start' END AS fault
    FROM downloads d
)
SELECT feed, row_id, ticker, market_time, coalesce(fault, 'superseded') AS reason,
       if(fault IS NULL, kept_id, NULL) AS winner_id
FROM judged
WHERE fault IS NOT NULL OR row_id <> kept_id
