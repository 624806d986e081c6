SELECT ticker, date, dividends, splits
FROM action_versions
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, action_id DESC) = 1
