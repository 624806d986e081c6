WITH winners AS (
    SELECT ticker, frequency, date_trunc(frequency, date)::DATE AS period_start,
           if(isfinite(value), value, NULL) AS value
    FROM ticker_series
    WHERE frequency IN ('week', 'month', 'quarter')
    QUALIFY row_number() OVER (
        PARTITION BY ticker, frequency, period_start ORDER BY date DESC, obs_id DESC) = 1
), daily AS (
    SELECT ticker, date, max(value) FILTER (frequency = 'week') AS weekly,
           max(value) FILTER (frequency = 'month') AS monthly,
           max(value) FILTER (frequency = 'quarter') AS quarterly
    FROM previous_periods JOIN winners USING (frequency, period_start)
    GROUP BY ticker, date
)
SELECT ticker, date, adj_close,
       last_value(weekly IGNORE NULLS) OVER w AS week_value,
       last_value(monthly IGNORE NULLS) OVER w AS month_value,
       last_value(quarterly IGNORE NULLS) OVER w AS quarter_value
FROM panel_build LEFT JOIN daily USING (ticker, date)
WINDOW w AS (PARTITION BY ticker ORDER BY date)
