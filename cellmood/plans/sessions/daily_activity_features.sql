-- uses: session_days
WITH days AS (
    SELECT *, sum(total) OVER (PARTITION BY kind, sk_id, start_time_month, start_time_day) AS of_day
    FROM session_days
)
SELECT
    sk_id, start_time_month,
    count(DISTINCT start_time_day)::INT AS active_days,
    count(DISTINCT start_time_day) FILTER (kind = 'voice')::INT AS voice_days,
    count(DISTINCT start_time_day) FILTER (kind = 'data')::INT AS data_days,
    count(DISTINCT cell_lac_id) AS n_cells,
    sum(if(kind = 'voice', total, 0)) AS voice_dur_min,
    sum(if(kind = 'data', total, 0)) AS data_vol_mb,
    max(if(kind = 'voice', of_day, 0)) AS peak_voice_min,
    max(if(kind = 'data', of_day, 0)) AS peak_data_mb
FROM days GROUP BY sk_id, start_time_month
