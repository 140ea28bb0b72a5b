-- uses: typed_surveys, typed_snapshots
WITH joined AS (
    SELECT surveyed.* RENAME (dated AS contacted), snapshot.* EXCLUDE (sk_id)
    FROM typed_surveys surveyed LEFT JOIN typed_snapshots snapshot USING (sk_id)
),
usual_contact AS (
    SELECT split, contacted AS usual FROM joined WHERE contacted IS NOT NULL
    GROUP BY split, contact_date, contacted
    QUALIFY row_number() OVER (PARTITION BY split ORDER BY count(*) DESC, contact_date) = 1
),
usual_snapshot AS (
    SELECT split, dated AS usual FROM joined WHERE dated IS NOT NULL
    GROUP BY split, snap_date, dated
    QUALIFY row_number() OVER (PARTITION BY split ORDER BY count(*) DESC, snap_date) = 1
)
SELECT
    split, sk_id, csi,
    month(coalesce(contacted, usual_contact.usual))::INT AS contact_date_month,
    day(coalesce(contacted, usual_contact.usual))::INT AS contact_date_day,
    month(coalesce(dated, usual_snapshot.usual))::INT AS snap_date_month,
    day(coalesce(dated, usual_snapshot.usual))::INT AS snap_date_day,
    COLUMNS('^(base_type|act|arpu_group|.*_type_id|com_cat_(1|2|3|7|25|26|34))$'),
    coalesce(
        COLUMNS('^(revenue|itc|vas|rent_channel|roam|cost|com_cat_(8|1[7-9]|2[0-47-9]|3[0-3]))$'), 0
    ) AS "\0"
FROM joined LEFT JOIN usual_contact USING (split) LEFT JOIN usual_snapshot USING (split)
