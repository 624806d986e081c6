SELECT ticker, date, close,
       close / nullif(lag(close, 25) OVER w, 0) - 1 AS change25,
       close / nullif(lag(close, 50) OVER w, 0) - 1 AS change50,
       close / nullif(lag(close, 125) OVER w, 0) - 1 AS change125,
       if(count(volume) OVER last28 = 28,
          avg(volume) OVER last14 / nullif(avg(volume) OVER last28, 0), NULL) AS vrat
FROM bars_ingest
WINDOW w AS (PARTITION BY ticker ORDER BY date),
       last14 AS (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
       last28 AS (w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)
QUALIFY lead(date) OVER w IS NULL
