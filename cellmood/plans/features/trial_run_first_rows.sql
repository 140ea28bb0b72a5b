-- uses: typed_snapshots, typed_usage
SELECT
    sk_id, month(snapshot.dated)::INT AS snap_date_month, csi,
    count(*) AS n_rows, count(DISTINCT cell_lac_id) AS n_cells
FROM (FROM subs_csi_train ORDER BY sk_id LIMIT 1000)
JOIN (FROM typed_snapshots ORDER BY sk_id, snap_date NULLS FIRST LIMIT 1000) snapshot USING (sk_id)
JOIN (
    FROM typed_usage ORDER BY sk_id, cell_lac_id NULLS FIRST, mon NULLS FIRST LIMIT 1000
) used USING (sk_id)
WHERE month(snapshot.dated) = month(used.dated)
GROUP BY ALL
