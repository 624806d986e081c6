WITH bodies AS (
    SELECT DISTINCT request_id, content_type, if(json_valid(body), body, 'null') AS body
    FROM load_requests
), members AS (
    SELECT *,
           if(json_type(body, '$.table_id') = 'VARCHAR', body ->> '$.table_id', '') AS named_table,
           if(json_type(body, '$.uri') = 'VARCHAR', body ->> '$.uri', '') AS named_file,
           (body -> '$.replace_flag')::VARCHAR AS flag
    FROM bodies
)
SELECT request_id,
       CASE WHEN lower(trim(split_part(coalesce(content_type, ''), ';', 1), ' '))
                 <> 'application/json' THEN 'content_type'
            WHEN json_type(body) <> 'OBJECT' THEN 'bad_json'
            WHEN named_table = '' THEN 'no_table_id'
            WHEN named_file = '' THEN 'no_uri'
            WHEN NOT json_exists(body, '$.replace_flag') THEN 'no_replace_flag' END AS problem,
       if(problem IS NULL, named_table, NULL) AS table_id,
       if(problem IS NULL, named_file, NULL) AS uri,
       CASE WHEN problem IS NOT NULL THEN NULL
            WHEN flag = 'true' OR try_cast(flag AS DOUBLE) = 1 THEN 'replace'
            ELSE 'append' END AS load_mode
FROM members
