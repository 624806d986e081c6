SELECT ticker, count(date) AS n_features, count(*) FILTER (role = 'train') AS n_train,
       least(n_train // 750, 3)::INT AS n_folds,
       CASE WHEN n_features = 0 THEN 'no_data'
            WHEN min(label) = max(label) THEN 'constant_label'
            WHEN n_folds < 2 OR n_train = 750 * n_folds THEN 'too_short'
            ELSE 'ok' END AS status
FROM (SELECT DISTINCT ticker FROM universe WHERE ticker IS NOT NULL)
LEFT JOIN max_return_labels USING (ticker)
GROUP BY ticker
