-- uses: session_days
SELECT sk_id, cell_lac_id, start_time_month, start_time_day, total AS voice_dur_min
FROM session_days WHERE kind = 'voice'
