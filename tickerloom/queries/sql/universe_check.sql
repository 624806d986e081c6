WITH listings AS (
    SELECT *,
           translate(trim(ticker, ' '), 'abcdefghijklmnopqrstuvwxyz',
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidied,
           row_number() OVER (PARTITION BY dataset, ticker ORDER BY listing_id) AS occurrence,
           count(DISTINCT type) OVER (PARTITION BY ticker) AS n_types
    FROM universe
), judged AS (
    SELECT *,
           CASE WHEN coalesce(tidied, '') = '' THEN 'blank'
                WHEN occurrence > 1 THEN 'repeated'
                WHEN ticker NOT IN (SELECT ticker FROM feed_bars)
                    THEN if(tidied IN (SELECT ticker FROM feed_bars), 'misspelt', 'unknown')
                WHEN n_types > 1 THEN 'type_conflict' END AS problem
    FROM listings
)
SELECT listing_id, dataset, ticker, problem, if(problem = 'misspelt', tidied, NULL) AS suggestion
FROM judged
