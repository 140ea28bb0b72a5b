-- uses: typed_snapshots
SELECT
    sk_id,
    row_number() OVER (ORDER BY sk_id) AS line_no,
    count(com_cat_30) AS n_scores,
    avg(com_cat_30) AS predicted_csi
FROM subs_csi_test LEFT JOIN typed_snapshots USING (sk_id)
GROUP BY sk_id
