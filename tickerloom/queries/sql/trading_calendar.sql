SELECT date, (row_number() OVER (ORDER BY date))::INT AS day_index,
       (date - DATE '1899-12-30')::INT AS date_num, weekofyear(date)::INT AS iso_week,
       month(date)::INT AS month_no, quarter(date)::INT AS quarter_no, year(date)::INT AS year_no,
       (date_trunc('week', date) + INTERVAL 7 DAY)::DATE AS next_week,
       (date_trunc('month', date) + INTERVAL 1 MONTH)::DATE AS next_month,
       (date_trunc('quarter', date) + INTERVAL 3 MONTH)::DATE AS next_quarter,
       count(*) AS n_tickers, count(close) AS n_priced
FROM history_build
WHERE date >= DATE '1899-12-31'
GROUP BY date
