WITH current_versions AS (
    SELECT uri, file_id
    FROM csv_files ANTI JOIN csv_bad_lines USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY uri ORDER BY landed_at DESC, file_id DESC) = 1
)
SELECT * EXCLUDE (line_no) FROM current_versions JOIN csv_load_stream USING (file_id)
