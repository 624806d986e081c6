WITH judged AS (
    SELECT ticker, date, dividends, close,
           CASE WHEN b.ticker IS NULL THEN 'no_bar'
                WHEN close IS NULL OR close <= 0 THEN 'no_price'
                WHEN dividends < 0 THEN 'negative'
                WHEN dividends >= close THEN 'wipes_out' END AS reason
    FROM actions_ingest a LEFT JOIN bars_ingest b USING (ticker, date)
    WHERE dividends <> 0
)
SELECT *,
       (SELECT count(*) FROM bars_ingest b WHERE b.ticker = j.ticker AND b.date <= j.date) AS n_bars
FROM judged j
WHERE reason IS NOT NULL
