-- uses: parse_usage_numbers, voice_daily_rollup
SELECT sk_id, cell_lac_id, mon, sum_minutes, start_time_day, voice_dur_min
FROM (SELECT *, mon AS start_time_month FROM parse_usage_numbers)
LEFT JOIN voice_daily_rollup USING (sk_id, cell_lac_id, start_time_month)
