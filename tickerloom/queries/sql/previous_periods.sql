-- For each calendar date and frequency, the first day of the period before the date's own.
SELECT date, unnest(['week', 'month', 'quarter']) AS frequency,
       unnest([date_trunc('week', date) - INTERVAL 7 DAY,
               date_trunc('month', date) - INTERVAL 1 MONTH,
               date_trunc('quarter', date) - INTERVAL 3 MONTH])::DATE AS period_start
FROM trading_calendar
