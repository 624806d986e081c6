WITH pairs AS (
    SELECT ticker, date,
           unnest([h.dividends, h.splits, h.open, h.high, h.low, h.close, h.adj_close, h.volume,
                   h."real"]) AS now,
           unnest([e.dividends, e.splits, e.open, e.high, e.low, e.close, e.adj_close, e.volume,
                   e."real"]) AS earlier
    FROM history_build h JOIN earlier_history e USING (ticker, date)
), compared AS (
    SELECT ticker, date,
           if(bool_or((now IS NULL) <> (earlier IS NULL)
                      OR abs(now - earlier) > 1e-9 * greatest(abs(now), abs(earlier))),
              'updated', 'unchanged') AS kind
    FROM pairs
    GROUP BY ticker, date
)
SELECT h.*, coalesce(kind, 'inserted') AS change_kind
FROM history_build h LEFT JOIN compared USING (ticker, date)
