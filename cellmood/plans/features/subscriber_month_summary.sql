-- uses: prepare_snapshots, parse_usage_numbers
SELECT
    sk_id, snap_date_month, csi,
    count(*) AS n_rows,
    count(DISTINCT cell_lac_id) AS n_cells,
    sum(revenue) AS revenue,
    avg(revenue) AS revenue_mean,
    sum(sum_data_mb) AS sum_data_mb,
    sum(if(sum_data_min = 0, 0, sum_data_mb / sum_data_min)) AS data_speed,
    if(round(sum(sum_data_min), 6) = 0, 0, sum(sum_data_mb) / sum(sum_data_min)) AS overall_speed
FROM prepare_snapshots JOIN parse_usage_numbers USING (sk_id)
WHERE split = 'train' AND mon = snap_date_month
GROUP BY sk_id, snap_date_month, csi
