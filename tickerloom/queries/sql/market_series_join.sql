WITH winners AS (
    SELECT frequency, date_trunc(frequency, date)::DATE AS period_start,
           if(isfinite(value), value, NULL) AS value
    FROM market_series
    WHERE frequency IN ('week', 'month', 'quarter')
    QUALIFY row_number() OVER (
        PARTITION BY frequency, period_start ORDER BY date DESC, obs_id DESC) = 1
), daily AS (
    SELECT date, max(value) FILTER (frequency = 'week') AS week_value,
           max(value) FILTER (frequency = 'month') AS month_value,
           max(value) FILTER (frequency = 'quarter') AS quarter_value
    FROM previous_periods JOIN winners USING (frequency, period_start)
    GROUP BY date
)
SELECT ticker, date, close, week_value, month_value, quarter_value
FROM bars_ingest LEFT JOIN daily USING (date)
