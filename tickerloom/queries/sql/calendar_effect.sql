WITH peaks AS (
    SELECT ticker, date, max(adj_close) OVER (
               PARTITION BY ticker ORDER BY date ROWS BETWEEN CURRENT ROW AND 249 FOLLOWING) AS peak
    FROM panel_build
), gaps AS (
    SELECT ticker, ("real" - peak) / "real" AS gap
    FROM history_build JOIN peaks USING (ticker, date)
    WHERE "real" > 0
)
SELECT ticker, count(*) AS n_compared, count(*) FILTER (gap > 1e-9) AS n_different,
       avg(gap) AS mean_gap, max(gap) AS max_gap
FROM gaps
GROUP BY ticker
