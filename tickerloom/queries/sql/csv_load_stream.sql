SELECT file_id, line_no, try_cast(fields[1] AS DATE) AS date,
       try_cast(fields[2] AS DOUBLE) AS dividends, try_cast(fields[3] AS DOUBLE) AS splits,
       try_cast(fields[4] AS DOUBLE) AS open, try_cast(fields[5] AS DOUBLE) AS high,
       try_cast(fields[6] AS DOUBLE) AS low, try_cast(fields[7] AS DOUBLE) AS close,
       try_cast(fields[8] AS BIGINT) AS volume, fields[9] AS ticker
FROM csv_data_lines ANTI JOIN csv_bad_lines USING (file_id)
