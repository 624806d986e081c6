WITH places AS (
    SELECT dataset, ticker, min(listing_id) AS place FROM universe GROUP BY ALL
)
SELECT dataset, date, list(ticker ORDER BY place) AS tickers,
       flatten(list([dividends, splits, open, high, low, close, adj_close, volume]
                    ORDER BY place)) AS cells,
       date_num
FROM panel_wide_reimport JOIN places USING (dataset, ticker)
GROUP BY dataset, date, date_num
