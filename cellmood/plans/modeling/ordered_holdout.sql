-- uses: typed_snapshots
WITH months AS (
    SELECT DISTINCT sk_id, month(dated)::INT AS snap_date_month, csi
    FROM typed_snapshots JOIN subs_csi_train USING (sk_id)
    WHERE csi IN (0, 1) AND dated IS NOT NULL
)
SELECT
    *,
    row_number() OVER (ORDER BY sk_id, snap_date_month) AS row_no,
    row_no > count(*) OVER () - ceil(count(*) OVER () / 5) AS is_holdout
FROM months
