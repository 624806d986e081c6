SELECT ticker, fold, count(*) FILTER (fits) AS n_fit,
       min(date) FILTER (fits) AS fit_start, max(date) FILTER (fits) AS fit_end,
       min(date) FILTER (NOT fits) AS valid_start, max(date) FILTER (NOT fits) AS valid_end
FROM fold_rows
GROUP BY ticker, fold
