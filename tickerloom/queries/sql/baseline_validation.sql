WITH constants AS (
    SELECT ticker, fold, unnest([1, 2, 3]) AS precedence,
           unnest(['mean', 'median', 'last']) AS predictor,
           unnest([avg(scaled), median(scaled), arg_max(scaled, date)]) AS guess
    FROM fold_rows
    WHERE fits
    GROUP BY ticker, fold
), errors AS (
    SELECT ticker, fold, precedence, predictor, avg(abs(scaled - guess)) AS mae
    FROM fold_rows JOIN constants USING (ticker, fold)
    WHERE NOT fits
    GROUP BY ALL
), summary AS (
    SELECT ticker, precedence, predictor, avg(mae) AS mean_mae, stddev_pop(mae) AS std_mae,
           avg(mae) <= min(avg(mae)) OVER (PARTITION BY ticker) + 1e-9 AS ties
    FROM errors
    GROUP BY ticker, precedence, predictor
)
SELECT ticker, predictor, mean_mae, std_mae,
       row_number() OVER (PARTITION BY ticker ORDER BY ties DESC, precedence) = 1 AS is_best
FROM summary
