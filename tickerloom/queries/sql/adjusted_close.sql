SELECT ticker, date, close, dividends,
       product(if(close > 0 AND dividends IS NOT NULL, (close - dividends) / close, 1))
           OVER (PARTITION BY ticker ORDER BY date DESC) AS factor,
       close * factor AS adj_close
FROM bars_ingest LEFT JOIN actions_ingest USING (ticker, date)
