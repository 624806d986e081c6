-- Each usable download of an action, once.
SELECT DISTINCT ticker, date, action_id,
       if(isfinite(dividends), dividends, NULL) AS dividends,
       if(isfinite(splits), splits, NULL) AS splits,
       fetched_at
FROM dated_actions
WHERE date IS NOT NULL AND ticker IN (SELECT ticker FROM universe)
