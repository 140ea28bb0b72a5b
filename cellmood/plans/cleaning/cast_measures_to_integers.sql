-- uses: filled_snapshots
SELECT
    sk_id, snap_date,
    TRY_CAST(trunc(
        COLUMNS('^(revenue|itc|vas|rent_channel|roam|cost|com_cat_(8|1[7-9]|2[0-47-9]|3[0-3]))$')
    ) AS BIGINT) AS "\0"
FROM filled_snapshots
