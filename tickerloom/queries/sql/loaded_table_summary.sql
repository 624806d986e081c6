SELECT table_id, count(*) FILTER (outcome = 'loaded') AS n_loads,
       count(*) FILTER (outcome <> 'loaded') AS n_failed,
       max(received_at) FILTER (outcome = 'loaded') AS last_loaded_at,
       last(total_rows ORDER BY received_at, request_id) AS total_rows
FROM served_requests JOIN load_requests_run USING (request_id, table_id, outcome)
GROUP BY table_id
