-- Every feature row once per kind of label.
WITH ahead AS (
    SELECT ticker, date, adj_close, count(*) OVER next250 < 250 AS is_open,
           max(adj_close) OVER next250 AS peak, lead(adj_close, 250) OVER w AS at_horizon
    FROM feature_matrix
    WINDOW w AS (PARTITION BY ticker ORDER BY date),
           next250 AS (w ROWS BETWEEN CURRENT ROW AND 249 FOLLOWING)
), labelled AS (
    SELECT ticker, date, is_open, unnest(['max', 'point']) AS kind,
           (unnest([if(is_open, NULL, peak), at_horizon]) - adj_close)
               / nullif(adj_close, 0) AS label
    FROM ahead
)
SELECT kind, ticker, date, label,
       min(label) OVER (PARTITION BY kind, ticker) AS lo,
       max(label) OVER (PARTITION BY kind, ticker) AS hi,
       (label - lo) / nullif(hi - lo, 0) AS scaled,
       CASE WHEN is_open THEN 'score' WHEN scaled IS NOT NULL THEN 'train' ELSE 'unused' END AS role
FROM labelled
