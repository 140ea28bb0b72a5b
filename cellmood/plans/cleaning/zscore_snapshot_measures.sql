-- uses: filled_snapshots
WITH measures AS (
    SELECT
        sk_id, snap_date,
        COLUMNS('^(revenue|itc|vas|rent_channel|roam|cost|com_cat_(8|1[7-9]|2[0-47-9]|3[0-3]))$')
    FROM filled_snapshots
)
SELECT
    sk_id, snap_date,
    (COLUMNS(* EXCLUDE (sk_id, snap_date)) - avg(COLUMNS(* EXCLUDE (sk_id, snap_date))) OVER ())
        / nullif(stddev_samp(COLUMNS(* EXCLUDE (sk_id, snap_date))) OVER (), 0) AS "\0"
FROM measures
