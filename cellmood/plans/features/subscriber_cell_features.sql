-- uses: joined_rows
SELECT
    split, sk_id, snap_date_month, cell_lac_id, csi, internet_type_id,
    COLUMNS('^(sum_.*|[^_].*_sum|part_.*|rbu_.*|volume_.*|sho_factor|util_.*)$'),
    costs, data_speed, best_network, bad_internet
FROM joined_rows
