-- Each data line of each landed file, with its unquoted fields and the reason if it is bad.
WITH lines AS (
    SELECT file_id, uri, landed_at, generate_subscripts(texts, 1)::INT AS line_no,
           unnest(texts) AS line
    FROM (SELECT DISTINCT file_id, uri, landed_at, regexp_split_to_array(content, '\r?\n') AS texts
          FROM csv_files)
), cut AS (
    SELECT *, regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),){9}') AS has_nine,
           [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)] AS fields
    FROM lines
    WHERE line_no > 1 AND line <> ''
)
SELECT *,
       CASE WHEN NOT has_nine THEN 'field_count'
            WHEN NOT regexp_full_match(fields[1], '\d{4}-\d{2}-\d{2}') OR fields[1] < '0001'
              OR (fields[1] IS NOT NULL AND try_cast(fields[1] AS DATE) IS NULL) THEN 'date'
            ELSE coalesce(
                ['dividends', 'splits', 'open', 'high', 'low', 'close'][list_position(
                    [f IS NULL OR (regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                                   AND coalesce(isfinite(try_cast(f AS DOUBLE)), false))
                     FOR f IN fields[2:7]], false)],
                if(fields[8] IS NULL OR (regexp_full_match(fields[8], '[+-]?\d+')
                                         AND try_cast(fields[8] AS BIGINT) IS NOT NULL),
                   NULL, 'volume')) END AS reason
FROM cut
