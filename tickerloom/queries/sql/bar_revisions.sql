WITH versions AS (
    SELECT *, row_number() OVER w AS version_no,
           row_number() OVER w > 1 AND close IS DISTINCT FROM lag(close) OVER w AS changed
    FROM bar_versions
    WINDOW w AS (PARTITION BY ticker, date ORDER BY fetched_at, bar_id)
)
SELECT ticker, date, count(*) AS n_versions, count(*) FILTER (changed) AS n_changes,
       first(close ORDER BY version_no) AS first_close,
       last(close ORDER BY version_no) AS final_close,
       (max(fetched_at::DATE) FILTER (changed) - min(fetched_at::DATE))::INT AS days_to_settle
FROM versions
GROUP BY ticker, date
HAVING bool_or(changed)
