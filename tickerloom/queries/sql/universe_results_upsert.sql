WITH averages AS (
    SELECT ticker, mean_mae, avg(label) AS mean_label
    FROM training_rows JOIN baseline_validation USING (ticker)
    WHERE predictor = 'mean'
    GROUP BY ticker, mean_mae
)
SELECT listing_id, nullif(dataset, '') AS dataset, nullif(ticker, '') AS ticker,
       nullif(type, '') AS type, nullif(name, '') AS name, nullif(venue, '') AS venue,
       nullif(notes, '') AS notes, coalesce(mean_mae, -1) AS mae,
       close_last * (1 + coalesce(mean_label, -1)) AS predict, close_last,
       (SELECT max(date) FROM trading_calendar) AS predict_date,
       coalesce(mean_label, -1) AS predict_pct
FROM universe LEFT JOIN last_close_snapshot USING (ticker) LEFT JOIN averages USING (ticker)
