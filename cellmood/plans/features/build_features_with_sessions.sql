-- uses: matrix_rows_with_sessions
SELECT
    sk_id, snap_date_month, csi, contact_date_day,
    COLUMNS('^(base_type|act|arpu_group|.*_type_id|com_cat_(1|2|3|7|25|26|34))$'),
    [*COLUMNS('^(revenue|itc|vas|rent_channel|roam|cost|com_cat_(8|1[7-9]|2[0-47-9]|3[0-3]))$')]
        AS snapshot_measures,
    sum_minutes, sum_data_mb, sum_data_min, voice_dur_min, data_vol_mb,
    COLUMNS('^([^_].*_sum|part_.*|rbu_.*|volume_.*|sho_factor|util_.*)$'),
    bad_internet, data_speed, costs,
    _revenue_count AS stat_count,
    [*COLUMNS('^_.*_mean$')] AS stat_mean,
    [*COLUMNS('^_.*_max$')] AS stat_max,
    [*COLUMNS('^_.*_min$')] AS stat_min,
    [*COLUMNS('^_.*_sum$')] AS stat_sum,
    [*COLUMNS('^_.*_mode$')] AS stat_mode
FROM matrix_rows_with_sessions
