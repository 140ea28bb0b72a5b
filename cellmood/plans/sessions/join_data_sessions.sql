-- uses: parse_usage_numbers, voice_daily_rollup, data_daily_rollup
SELECT sk_id, cell_lac_id, mon, sum_data_mb, start_time_day, voice_dur_min, data_vol_mb
FROM (SELECT *, mon AS start_time_month FROM parse_usage_numbers)
LEFT JOIN voice_daily_rollup USING (sk_id, cell_lac_id, start_time_month)
LEFT JOIN data_daily_rollup USING (sk_id, cell_lac_id, start_time_month, start_time_day)
