-- uses: filled_snapshots
WITH listed AS (
    SELECT sk_id, snap_date, [*COLUMNS(* EXCLUDE (sk_id, snap_date))] AS features
    FROM filled_snapshots
)
SELECT sk_id, snap_date, coalesce(csi, 0) AS label, csi IS NULL AS label_filled, features
FROM subs_csi_train JOIN listed USING (sk_id)
