-- uses: typed_snapshots
WITH points AS (
    SELECT DISTINCT
        dense_rank() OVER from_top AS point_no,
        com_cat_30 AS threshold,
        sum(csi) OVER from_top::BIGINT AS true_positives,
        sum(1 - csi) OVER from_top::BIGINT AS false_positives
    FROM typed_snapshots JOIN subs_csi_train USING (sk_id)
    WHERE csi IN (0, 1) AND com_cat_30 IS NOT NULL
    WINDOW from_top AS (ORDER BY com_cat_30 DESC)
)
SELECT
    *,
    true_positives / nullif(max(true_positives) OVER (), 0) AS tpr,
    false_positives / nullif(max(false_positives) OVER (), 0) AS fpr
FROM points
