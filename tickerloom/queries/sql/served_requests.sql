-- Each request's outcome. Its era counts the replacements of its table up to and including it.
WITH matched AS (
    SELECT r.*, file_id
    FROM (SELECT * FROM load_request_check
          JOIN (SELECT DISTINCT request_id, received_at FROM load_requests) USING (request_id)) r
    LEFT JOIN csv_files f ON f.uri = r.uri AND landed_at <= received_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY landed_at DESC, file_id DESC) = 1
), sizes AS (
    SELECT file_id, count(*) AS n_lines, count(reason) AS n_bad FROM csv_data_lines GROUP BY file_id
), judged AS (
    SELECT *,
           CASE WHEN problem IS NOT NULL THEN 'invalid'
                WHEN file_id IS NULL THEN 'no_file'
                WHEN n_bad > 0 THEN 'bad_file'
                ELSE 'loaded' END AS outcome
    FROM matched LEFT JOIN sizes USING (file_id)
)
SELECT *, if(outcome = 'loaded', coalesce(n_lines, 0), 0) AS loaded_rows,
       count(*) FILTER (outcome = 'loaded' AND load_mode = 'replace')
           OVER (PARTITION BY table_id ORDER BY received_at, request_id) AS era
FROM judged
