-- The typed snapshots with missing measures as 0.
-- uses: typed_snapshots
SELECT
    sk_id, snap_date,
    COLUMNS('^(base_type|act|arpu_group|.*_type_id|com_cat_(1|2|3|7|25|26|34))$'),
    coalesce(
        COLUMNS('^(revenue|itc|vas|rent_channel|roam|cost|com_cat_(8|1[7-9]|2[0-47-9]|3[0-3]))$'), 0
    ) AS "\0"
FROM typed_snapshots
