SELECT * EXCLUDE (fetched_at)
FROM bar_versions
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, bar_id DESC) = 1
