-- uses: matrix_rows
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * EXCLUDE (split, sk_id)
    FROM matrix_rows WHERE split = 'train'
),
cells AS (FROM numbered UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (row_no)))))
SELECT
    a.name AS column_a,
    b.name AS column_b,
    count(a.x + b.x) AS n_rows,
    nullif(corr(a.x, b.x), 'NaN') AS correlation
FROM cells a JOIN cells b ON a.row_no = b.row_no AND a.name < b.name
GROUP BY ALL
