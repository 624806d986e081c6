WITH repeated AS (
    SELECT ticker, date, adj_close, unnest([20, 60, 125, 250, 500]) AS horizon FROM panel_build
), outcomes AS (
    SELECT ticker, horizon,
           if(count(*) OVER ahead = horizon,
              (max(adj_close) OVER ahead - adj_close) / nullif(adj_close, 0), NULL) AS best,
           (lead(adj_close, horizon) OVER w - adj_close) / nullif(adj_close, 0) AS point
    FROM repeated
    WINDOW w AS (PARTITION BY ticker, horizon ORDER BY date),
           ahead AS (w ROWS BETWEEN CURRENT ROW AND horizon - 1 FOLLOWING)
)
SELECT ticker, horizon, count(best) AS n_best, avg(best) AS mean_best, min(best) AS lo_best,
       max(best) AS hi_best, count(point) AS n_point, avg(point) AS mean_point
FROM outcomes
GROUP BY ticker, horizon
