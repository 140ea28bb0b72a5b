-- uses: filled_snapshots
SELECT
    column_name,
    bool_or(x IS NULL) AS has_null,
    min(x) AS min_value,
    max(x) AS max_value,
    count(DISTINCT [x]) >= 2 AS kept
FROM filled_snapshots
UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (sk_id, snap_date))))
GROUP BY column_name
