-- uses: typed_surveys, filled_snapshots
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, split, snapshot.*
    FROM typed_surveys JOIN filled_snapshots snapshot USING (sk_id)
),
cells AS (
    SELECT
        *,
        name ~ '^(base_type|act|arpu_group|.*_type_id|com_cat_(1|2|3|7|25|26|34))$' AS is_code
    FROM numbered UNPIVOT INCLUDE NULLS (
        x FOR name IN (COLUMNS(* EXCLUDE (row_no, split, sk_id, snap_date)))
    )
),
fitted AS (
    SELECT name, median(x) AS middle, avg(x) AS mean, nullif(stddev_samp(x), 0) AS deviation
    FROM cells WHERE split = 'train' GROUP BY name
),
filled AS (SELECT * REPLACE (coalesce(x, middle) AS x) FROM cells LEFT JOIN fitted USING (name)),
dictionary AS (
    SELECT DISTINCT
        name, x, dense_rank() OVER (PARTITION BY name ORDER BY printf('%.1f', x)) - 1 AS code
    FROM filled WHERE split = 'train' AND is_code AND x IS NOT NULL
),
cleaned AS (
    SELECT row_no, sk_id, snap_date, name, if(is_code, code, (x - mean) / deviation) AS x
    FROM filled LEFT JOIN dictionary USING (name, x) WHERE split = 'test'
)
SELECT
    sk_id, snap_date,
    COLUMNS('^(base_type|act|arpu_group|.*_type_id|com_cat_(1|2|3|7|25|26|34))$')::INT,
    COLUMNS('^(revenue|itc|vas|rent_channel|roam|cost|com_cat_(8|1[7-9]|2[0-47-9]|3[0-3]))$')
FROM cleaned PIVOT (
    first(x) FOR name IN (
        base_type, act, arpu_group, device_type_id, internet_type_id, com_cat_1, com_cat_2,
        com_cat_3, com_cat_7, com_cat_25, com_cat_26, com_cat_34, revenue, itc, vas,
        rent_channel, roam, cost, com_cat_8, com_cat_17, com_cat_18, com_cat_19, com_cat_20,
        com_cat_21, com_cat_22, com_cat_23, com_cat_24, com_cat_27, com_cat_28, com_cat_29,
        com_cat_30, com_cat_31, com_cat_32, com_cat_33
    )
)
