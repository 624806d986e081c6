SELECT date, dividends, splits, open, high, low, close, volume, ticker, file_id,
       count(*) OVER (PARTITION BY ticker, date) AS n_lines
FROM csv_load_stream JOIN (SELECT DISTINCT file_id, landed_at FROM csv_files) USING (file_id)
WHERE ticker IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ticker, date ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1
