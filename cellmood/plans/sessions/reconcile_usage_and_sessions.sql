-- uses: parse_usage_numbers, typed_sessions
WITH used AS (
    SELECT sk_id, cell_lac_id, mon AS month_no, count(*) AS n_usage, sum(COLUMNS('^sum_.*'))
    FROM parse_usage_numbers GROUP BY ALL
),
sessions AS (
    SELECT
        sk_id, cell_lac_id, month(dated)::INT AS month_no,
        count(*) FILTER (kind = 'voice') AS n_voice,
        count(*) FILTER (kind = 'data') AS n_data,
        sum(coalesce(amount, 0)) FILTER (kind = 'voice') AS voice_dur_min,
        sum(coalesce(amount, 0)) FILTER (kind = 'data') AS data_vol_mb
    FROM typed_sessions GROUP BY ALL
)
SELECT
    sk_id, cell_lac_id, month_no,
    coalesce(COLUMNS('^n_.*'), 0) AS "\0",
    sum_minutes, voice_dur_min, sum_data_mb, data_vol_mb,
    CASE
        WHEN sessions.sk_id IS NULL THEN 'usage_only'
        WHEN used.sk_id IS NULL THEN 'sessions_only'
        ELSE 'both'
    END AS coverage
FROM used FULL JOIN sessions USING (sk_id, cell_lac_id, month_no)
WHERE cell_lac_id IS NOT NULL AND month_no IS NOT NULL
