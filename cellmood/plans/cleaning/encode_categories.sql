WITH codes AS (
    SELECT
        sk_id, snap_date,
        COLUMNS('^(base_type|act|arpu_group|.*_type_id|com_cat_(1|2|3|7|25|26|34))$')::DOUBLE
    FROM subs_features
),
filled AS (
    SELECT
        sk_id, snap_date,
        coalesce(
            COLUMNS(* EXCLUDE (sk_id, snap_date)),
            median(COLUMNS(* EXCLUDE (sk_id, snap_date))) OVER ()
        ) AS "\0"
    FROM codes
)
SELECT
    sk_id, snap_date,
    (dense_rank() OVER (ORDER BY printf('%.1f', COLUMNS(* EXCLUDE (sk_id, snap_date)))) - 1)::INT
        AS "\0"
FROM filled
