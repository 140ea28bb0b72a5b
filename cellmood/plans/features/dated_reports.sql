-- The typed reports with month and day, a missing date taking the most frequent one.
-- uses: typed_reports
WITH usual AS (
    SELECT dated FROM typed_reports WHERE dated IS NOT NULL
    GROUP BY t_date, dated ORDER BY count(*) DESC, t_date LIMIT 1
)
SELECT
    *,
    month(coalesce(dated, (FROM usual)))::INT AS t_date_month,
    day(coalesce(dated, (FROM usual)))::INT AS t_date_day
FROM typed_reports
