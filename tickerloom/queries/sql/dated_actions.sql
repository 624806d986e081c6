-- Every downloaded action with its exchange-local day, which is null where it is unreadable.
SELECT *,
       CASE WHEN regexp_matches(market_time, '^\d{4}-\d{2}-\d{2}') AND market_time >= '0001'
            THEN try_cast(left(market_time, 10) AS DATE) END AS date
FROM feed_actions
