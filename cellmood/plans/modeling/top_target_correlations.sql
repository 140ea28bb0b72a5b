-- uses: matrix_rows
WITH features AS (
    SELECT feature, corr(x, csi) AS correlation
    FROM matrix_rows UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (split, sk_id, csi))))
    WHERE split = 'train'
    GROUP BY feature
)
SELECT row_number() OVER (ORDER BY round(correlation, 9) DESC, feature)::INT AS rank_no, *
FROM features
WHERE isfinite(correlation)
QUALIFY rank_no <= 10
