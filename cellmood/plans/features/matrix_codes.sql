-- The category codes of both matrices' rows.
-- uses: matrix_rows
WITH filled AS (
    SELECT
        split, sk_id, snap_date_month,
        coalesce(
            COLUMNS('^(base_type|act|arpu_group|.*_type_id|com_cat_(1|2|3|7|25|26|34))$'),
            median(COLUMNS('^(base_type|act|arpu_group|.*_type_id|com_cat_(1|2|3|7|25|26|34))$'))
                OVER ()
        ) AS "\0"
    FROM matrix_rows
)
SELECT
    split, sk_id, snap_date_month,
    dense_rank() OVER (ORDER BY COLUMNS(* EXCLUDE (split, sk_id, snap_date_month))::TEXT)::INT - 1
        AS "\0"
FROM filled
