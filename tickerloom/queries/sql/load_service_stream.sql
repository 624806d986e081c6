SELECT * EXCLUDE (load_mode) REPLACE (coalesce(kept_rows, 0) AS kept_rows)
FROM load_requests_run
LEFT JOIN (SELECT request_id, count(*) AS kept_rows FROM load_requests_stream GROUP BY request_id)
    USING (request_id)
