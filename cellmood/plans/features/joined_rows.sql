-- Every pairing of a snapshot with a usage row of its month, filled and with derived features.
-- uses: prepare_snapshots, parse_usage_numbers, prepare_cell_kpis
WITH joined AS (
    SELECT
        snapshot,
        used.* EXCLUDE (sk_id, mon, n_unreadable),
        kpi.* EXCLUDE (cell_lac_id, t_date_month)
    FROM prepare_snapshots snapshot
    LEFT JOIN parse_usage_numbers used ON used.sk_id = snapshot.sk_id AND mon = snap_date_month
    LEFT JOIN prepare_cell_kpis kpi ON kpi.cell_lac_id = used.cell_lac_id AND t_date_month = mon
    WHERE split = 'test' OR kpi.cell_lac_id IS NOT NULL
),
filled AS (
    SELECT
        snapshot.*,
        cell_lac_id,
        coalesce(
            COLUMNS('^(sum_.*|[^_].*_sum|part_.*|rbu_.*|volume_.*|sho_factor|util_.*)$'),
            median(COLUMNS('^(sum_.*|[^_].*_sum|part_.*|rbu_.*|volume_.*|sho_factor|util_.*)$'))
                OVER (PARTITION BY snapshot.split),
            0
        ) AS "\0"
    FROM joined
)
SELECT
    *,
    itc + vas + rent_channel + roam AS costs,
    if(sum_data_min = 0, 0, sum_data_mb / sum_data_min) AS data_speed,
    CASE
        WHEN round(cell_availability_4g_sum, 6) >= round(cell_availability_3g_sum, 6)
            AND round(cell_availability_4g_sum, 6) >= round(cell_availability_2g_sum, 6) THEN 1
        WHEN round(cell_availability_3g_sum, 6) >= round(cell_availability_2g_sum, 6) THEN 2
        ELSE 3
    END AS best_network,
    if(internet_type_id < best_network, 1, 0)::DOUBLE AS bad_internet
FROM filled
