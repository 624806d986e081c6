-- The training rows of the tickers that can be forecast, numbered from 0.
SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) - 1 AS place
FROM max_return_labels JOIN feature_matrix USING (ticker, date) JOIN ticker_status USING (ticker)
WHERE role = 'train' AND status = 'ok'
