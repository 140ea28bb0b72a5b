-- uses: matrix_rows, matrix_codes
WITH learning AS (
    SELECT split, sk_id, snap_date_month, csi FROM matrix_rows
    WHERE split = 'train' AND csi IN (0, 1)
    QUALIFY row_number() OVER (ORDER BY sk_id DESC, snap_date_month DESC) > ceil(count(*) OVER () / 5)
),
cells AS (
    SELECT * FROM matrix_codes
    UNPIVOT (code FOR name IN (COLUMNS(* EXCLUDE (split, sk_id, snap_date_month))))
),
rated AS (
    SELECT
        split, sk_id, snap_date_month, name,
        if(split = 'test',
            (coalesce(sum(csi) OVER category, 0) + 0.5) / (count(csi) OVER category + 1),
            (coalesce(sum(csi) OVER earlier, 0) + 0.5) / (count(csi) OVER earlier + 1)) AS rate
    FROM cells LEFT JOIN learning USING (split, sk_id, snap_date_month)
    WINDOW category AS (PARTITION BY name, code), earlier AS (
        PARTITION BY name, code ORDER BY sk_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT * FROM (
    PIVOT rated
    ON name IN (
        base_type, act, arpu_group, device_type_id, internet_type_id, com_cat_1, com_cat_2,
        com_cat_3, com_cat_7, com_cat_25, com_cat_26, com_cat_34
    )
    USING max(rate)
    GROUP BY split, sk_id, snap_date_month
)
