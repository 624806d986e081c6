SELECT ticker, date, date_num, adj_close, forward_vrat AS vrat, drat, splits, adj2, adj5, adj10
FROM filled_features
WHERE adj_close + vrat + drat + splits + adj2 + adj5 + adj10 IS NOT NULL
