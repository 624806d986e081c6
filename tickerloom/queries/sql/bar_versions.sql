-- Each usable download of a bar, once.
SELECT DISTINCT ticker, date, bar_id,
       if(isfinite(open), open, NULL) AS open,
       if(isfinite(high), high, NULL) AS high,
       if(isfinite(low), low, NULL) AS low,
       if(isfinite(close), close, NULL) AS close,
       volume, fetched_at
FROM dated_bars
WHERE date >= DATE '1980-01-01' AND ticker IN (SELECT ticker FROM universe)
