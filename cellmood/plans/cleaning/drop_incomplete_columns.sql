-- uses: typed_surveys, typed_snapshots
WITH stacked AS (
    SELECT split, csi, snapshot.* EXCLUDE (sk_id, snap_date, dated)
    FROM typed_surveys JOIN typed_snapshots snapshot USING (sk_id)
)
SELECT
    column_name,
    count(*) FILTER (x IS NULL AND split = 'train') AS n_missing_train,
    count(*) FILTER (x IS NULL AND split = 'test') AS n_missing_test,
    column_name = 'csi' OR count(x) = count(*) AS kept
FROM stacked UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (split))))
GROUP BY column_name
