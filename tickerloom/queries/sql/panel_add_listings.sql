WITH stocks AS (
    SELECT ticker, date FROM history_build
    WHERE ticker IN (SELECT ticker FROM universe WHERE type = 'stock')
), stored AS (
    SELECT * FROM panel_build
    WHERE ticker IN (SELECT ticker FROM stocks) AND date IN (SELECT date FROM stocks)
)
SELECT *, if(ticker IN (SELECT ticker FROM stored), 'new_date', 'new_ticker') AS reason
FROM panel_build ANTI JOIN stored USING (ticker, date)
