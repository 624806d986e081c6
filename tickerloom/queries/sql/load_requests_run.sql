SELECT request_id, table_id, load_mode, outcome, file_id, loaded_rows,
       if(outcome = 'invalid', NULL, sum(loaded_rows) OVER (
           PARTITION BY table_id, era ORDER BY received_at, request_id))::BIGINT AS total_rows
FROM served_requests
