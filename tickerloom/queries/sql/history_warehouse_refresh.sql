SELECT ticker, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
       count(adj_close) AS n_adj_close, count("real") AS n_real,
       sum(adj_close) AS sum_adj_close, sum("real") AS sum_real, max(volume) AS max_volume
FROM history_build
GROUP BY ticker
