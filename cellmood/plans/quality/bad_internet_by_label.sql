-- uses: joined_rows
SELECT
    snap_date_month, internet_type_id, csi,
    count(*) AS n_rows,
    count(DISTINCT sk_id) AS n_subscribers,
    count(*) FILTER (bad_internet = 1) AS n_bad,
    avg(bad_internet) AS bad_share,
    avg(data_speed) AS mean_data_speed,
    avg(costs) AS mean_costs
FROM joined_rows WHERE split = 'train' GROUP BY ALL
