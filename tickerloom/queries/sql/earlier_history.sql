-- The history of the downloads before 2024-07-01.
WITH bars AS (
    SELECT * FROM bar_versions
    WHERE fetched_at < TIMESTAMP '2024-07-01'
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, bar_id DESC) = 1
), actions AS (
    SELECT ticker, date, dividends, splits FROM action_versions
    WHERE fetched_at < TIMESTAMP '2024-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date ORDER BY fetched_at DESC, action_id DESC) = 1
), adjusted AS (
    SELECT bars.*,
           close * product(if(close > 0 AND dividends IS NOT NULL, (close - dividends) / close, 1))
               OVER (PARTITION BY ticker ORDER BY date DESC) AS adj_close
    FROM bars LEFT JOIN actions USING (ticker, date)
), peaks AS (
    SELECT *, if(count(adj_close) OVER ahead = 250, max(adj_close) OVER ahead, NULL) AS "real"
    FROM adjusted
    WINDOW ahead AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN CURRENT ROW AND 249 FOLLOWING)
)
SELECT date, dividends, splits, open, high, low, close, adj_close, volume, "real", ticker
FROM peaks FULL JOIN actions USING (ticker, date)
