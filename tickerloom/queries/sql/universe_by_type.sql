SELECT listing_id, dataset, ticker, type,
       EXISTS (SELECT 1 FROM universe other
               WHERE other.ticker = u.ticker
                 AND (other.type = 'stock' OR other.ticker = 'SPY')) AS selected
FROM universe u
