-- uses: matrix_rows, matrix_codes
WITH codes AS (
    FROM matrix_codes
    UNPIVOT (x FOR column_name IN (COLUMNS(* EXCLUDE (split, sk_id, snap_date_month))))
),
others AS (
    FROM matrix_rows
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (split, sk_id))))
    WHERE column_name NOT IN (SELECT column_name FROM codes)
)
SELECT
    split, column_name,
    CASE
        WHEN column_name = 'csi' THEN 'label'
        WHEN column_name IN (SELECT column_name FROM codes) THEN 'category'
        WHEN starts_with(column_name, '_') THEN 'statistic'
        WHEN '_' || column_name || '_mode' IN (SELECT column_name FROM others) THEN 'measure'
        ELSE 'other'
    END AS column_role,
    count(*) AS n_rows, count(x) AS n_filled,
    min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value
FROM (FROM codes UNION ALL BY NAME FROM others)
GROUP BY split, column_name
