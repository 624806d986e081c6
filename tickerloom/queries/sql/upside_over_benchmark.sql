SELECT own.ticker, year(date)::INT AS year_no, count(*) AS n_days, avg(own.upside) AS mean_upside,
       avg(spy.upside) AS mean_benchmark,
       count(*) FILTER (own.upside - spy.upside > 1e-9) AS n_ahead
FROM realised_upside own JOIN realised_upside spy USING (date)
WHERE spy.ticker = 'SPY'
GROUP BY ALL
