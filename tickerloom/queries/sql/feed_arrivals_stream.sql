SELECT fetched_at::DATE AS fetch_day, count(DISTINCT bar_id) AS n_rows,
       count(DISTINCT ticker) AS n_tickers,
       count(DISTINCT bar_id) FILTER (date IS NULL) AS n_bad_date,
       count(DISTINCT bar_id) FILTER (fetched_at::DATE - date > 1) AS n_late,
       max(date) AS newest_day
FROM dated_bars
GROUP BY fetch_day
