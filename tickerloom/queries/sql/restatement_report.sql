WITH ends AS (
    SELECT ticker, max(date) AS old_last_date FROM earlier_history GROUP BY ticker
)
SELECT ticker, count(e.date) AS n_old, old_last_date,
       count(*) FILTER (h.date > old_last_date) AS n_appended,
       count(*) FILTER (h.date < old_last_date AND e.date IS NULL) AS n_late,
       count(e.date) FILTER (
           (h.adj_close IS NULL) <> (e.adj_close IS NULL)
           OR abs(h.adj_close - e.adj_close) > 1e-9 * greatest(abs(h.adj_close), abs(e.adj_close))
       ) AS n_restated,
       max(abs(h.adj_close / nullif(e.adj_close, 0) - 1)) AS max_change,
       n_late = 0 AND n_restated = 0 AS append_safe
FROM history_build h JOIN ends USING (ticker) LEFT JOIN earlier_history e USING (ticker, date)
GROUP BY ticker, old_last_date
