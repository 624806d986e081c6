WITH winners AS (
    SELECT ticker, date,
           if(isfinite(hv10), hv10, NULL) AS hv10,
           if(isfinite(hv180), hv180, NULL) AS hv180,
           if(isfinite(phv10), phv10, NULL) AS phv10,
           if(isfinite(phv180), phv180, NULL) AS phv180,
           if(isfinite(iv_call10), iv_call10, NULL) AS iv_call10,
           if(isfinite(iv_put10), iv_put10, NULL) AS iv_put10,
           if(isfinite(iv_call1080), iv_call1080, NULL) AS iv_call1080,
           if(isfinite(iv_put1080), iv_put1080, NULL) AS iv_put1080
    FROM option_vols
    WHERE date IS NOT NULL AND ticker IN (SELECT ticker FROM universe)
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY vol_id DESC) = 1
)
SELECT ticker, date, dividends, splits, close, adj_close, volume, winners.* EXCLUDE (ticker, date)
FROM history_build FULL JOIN winners USING (ticker, date)
