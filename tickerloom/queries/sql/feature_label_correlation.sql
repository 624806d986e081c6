SELECT ticker, feature, count(*) AS n_rows, avg(value) AS mean_value,
       stddev_pop(value) AS std_value,
       if(max(value) - min(value) > 1e-9, corr(value, label), NULL) AS correlation
FROM training_values
GROUP BY ticker, feature
