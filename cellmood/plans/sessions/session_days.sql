-- The positive daily totals of both kinds of session.
-- uses: typed_sessions
SELECT
    kind, sk_id, cell_lac_id,
    month(dated)::INT AS start_time_month, day(dated)::INT AS start_time_day,
    count(*) AS n_sessions, sum(amount) AS total
FROM typed_sessions
WHERE cell_lac_id IS NOT NULL AND dated IS NOT NULL
GROUP BY ALL
HAVING round(total, 6) > 0
