-- Both splits' matrices, unpacked and before category encoding.
-- uses: joined_rows
WITH monthly AS MATERIALIZED (
    SELECT
        split, sk_id, snap_date_month, csi, contact_date_day,
        avg(COLUMNS('^(base_type|act|arpu_group|.*_type_id|com_cat_(1|2|3|7|25|26|34))$')),
        sum(COLUMNS([
            'revenue', 'itc', 'vas', 'rent_channel', 'roam', 'cost', 'com_cat_8', 'com_cat_17',
            'com_cat_18', 'com_cat_19', 'com_cat_20', 'com_cat_21', 'com_cat_22', 'com_cat_23',
            'com_cat_24', 'com_cat_27', 'com_cat_28', 'com_cat_29', 'com_cat_30', 'com_cat_31',
            'com_cat_32', 'com_cat_33', 'sum_minutes', 'sum_data_mb', 'sum_data_min',
            'cell_availability_2g_sum', 'cell_availability_3g_sum', 'cell_availability_4g_sum',
            'drop_rate_2g_sum', 'blocking_rate_3g_sum', 'blocking_rate_lte_sum', 'part_cqi_lte',
            'rbu_avail', 'rbu_other_lte', 'rbu_own_lte', 'volume_lte', 'volume_3g',
            'sho_factor', 'util_ce_dl_3g'
        ])),
        sum(bad_internet) AS bad_internet, sum(data_speed) AS data_speed, sum(costs) AS costs
    FROM joined_rows
    WHERE snap_date_month IS NOT NULL
    GROUP BY ALL
),
cells AS (
    SELECT
        split, sk_id, name, x,
        count(*) OVER (PARTITION BY split, sk_id, name, round(x, 6)) AS n_equal
    FROM monthly UNPIVOT (x FOR name IN (COLUMNS(* EXCLUDE (split, sk_id))))
),
statistics AS (
    PIVOT cells
    ON name IN (
        revenue, itc, vas, rent_channel, roam, cost, com_cat_8, com_cat_17, com_cat_18,
        com_cat_19, com_cat_20, com_cat_21, com_cat_22, com_cat_23, com_cat_24, com_cat_27,
        com_cat_28, com_cat_29, com_cat_30, com_cat_31, com_cat_32, com_cat_33, sum_minutes,
        sum_data_mb, sum_data_min, cell_availability_2g_sum, cell_availability_3g_sum,
        cell_availability_4g_sum, drop_rate_2g_sum, blocking_rate_3g_sum, blocking_rate_lte_sum,
        part_cqi_lte, rbu_avail, rbu_other_lte, rbu_own_lte, volume_lte, volume_3g
    )
    USING
        count(x) AS count, avg(x) AS mean, max(x) AS max, min(x) AS min, sum(x) AS sum,
        arg_min(round(x, 6), [-n_equal, x]) AS mode
    GROUP BY split, sk_id
),
prefixed AS (SELECT split, sk_id, COLUMNS(* EXCLUDE (split, sk_id)) AS "_\0" FROM statistics)
SELECT * FROM monthly JOIN prefixed USING (split, sk_id)
