-- The rows that each fold fits or validates on.
SELECT ticker, fold, date, scaled, place < n_train - (n_folds - fold) * 750 AS fits
FROM (SELECT *, unnest(range(n_folds))::INT AS fold FROM training_rows)
WHERE place < n_train - (n_folds - fold - 1) * 750
