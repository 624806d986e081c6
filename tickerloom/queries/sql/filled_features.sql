-- Every panel row's features, filled forward, with the volume ratio in both directions.
WITH derived AS (
    SELECT ticker, date, date_num, adj_close, splits,
           if(count(volume) OVER next28 = 28,
              avg(volume) OVER next14 / nullif(avg(volume) OVER next28, 0), NULL) AS forward_vrat,
           if(count(volume) OVER last28 = 28,
              avg(volume) OVER last14 / nullif(avg(volume) OVER last28, 0), NULL) AS trailing_vrat,
           dividends / nullif(adj_close, 0) AS drat,
           adj_close / nullif(lag(adj_close, 125) OVER w, 0) - 1 AS adj2,
           adj_close / nullif(lag(adj_close, 50) OVER w, 0) - 1 AS adj5,
           adj_close / nullif(lag(adj_close, 25) OVER w, 0) - 1 AS adj10
    FROM panel_build
    WINDOW w AS (PARTITION BY ticker ORDER BY date),
           next14 AS (w ROWS BETWEEN CURRENT ROW AND 13 FOLLOWING),
           next28 AS (w ROWS BETWEEN CURRENT ROW AND 27 FOLLOWING),
           last14 AS (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
           last28 AS (w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)
)
SELECT ticker, date, date_num, adj_close, splits,
       last_value(forward_vrat IGNORE NULLS) OVER so_far AS forward_vrat,
       last_value(trailing_vrat IGNORE NULLS) OVER so_far AS trailing_vrat,
       last_value(drat IGNORE NULLS) OVER so_far AS drat,
       last_value(adj2 IGNORE NULLS) OVER so_far AS adj2,
       last_value(adj5 IGNORE NULLS) OVER so_far AS adj5,
       last_value(adj10 IGNORE NULLS) OVER so_far AS adj10
FROM derived
WINDOW so_far AS (PARTITION BY ticker ORDER BY date)
