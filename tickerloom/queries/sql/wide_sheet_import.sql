WITH lines AS (
    SELECT sheet_id, generate_subscripts(texts, 1)::INT AS line_no,
           string_split(unnest(texts), ',') AS cells
    FROM (SELECT sheet_id, regexp_split_to_array(content, '\r?\n') AS texts FROM wide_sheets)
), cells AS (
    SELECT sheet_id, line_no, len(cells) AS width, cells[1] AS day,
           generate_subscripts(cells, 1) AS place, unnest(cells) AS cell
    FROM lines
), header AS (
    SELECT sheet_id, width, split_part(cell, '_', 1) AS title,
           substr(cell, strpos(cell, '_') + 1) AS ticker, min(place) AS place
    FROM cells
    WHERE line_no = 1 AND place > 1
      AND regexp_matches(cell, '^(Dividends|Stock Splits|Open|High|Low|Close|Volume)_.')
    GROUP BY ALL
), numbers AS (
    SELECT *, try_cast(day AS DATE) AS date,
           CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS number
    FROM cells JOIN header USING (sheet_id, width, place)
    WHERE line_no > 1 AND regexp_full_match(day, '\d{4}-\d{2}-\d{2}') AND day >= '0001'
)
SELECT sheet_id, line_no, ticker, date,
       max(number) FILTER (title = 'Dividends') AS dividends,
       max(number) FILTER (title = 'Stock Splits') AS splits,
       max(number) FILTER (title = 'Open') AS open,
       max(number) FILTER (title = 'High') AS high,
       max(number) FILTER (title = 'Low') AS low,
       max(number) FILTER (title = 'Close') AS close,
       max(number) FILTER (title = 'Volume') AS volume
FROM numbers
WHERE date IS NOT NULL
GROUP BY ALL
