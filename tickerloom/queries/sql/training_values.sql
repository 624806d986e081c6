-- One row per training row and feature.
SELECT ticker, label, residual,
       unnest(['date_num', 'adj_close', 'vrat', 'drat', 'splits', 'adj2', 'adj5', 'adj10'])
           AS feature,
       unnest([date_num, adj_close, vrat, drat, splits, adj2, adj5, adj10]) AS value
FROM (SELECT *, scaled - avg(scaled) OVER (PARTITION BY ticker) AS residual FROM training_rows)
