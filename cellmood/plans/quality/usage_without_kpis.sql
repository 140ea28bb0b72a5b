-- uses: parse_usage_numbers, dated_reports
SELECT
    cell_lac_id, mon,
    count(*) AS n_rows,
    count(DISTINCT sk_id) AS n_subscribers,
    sum(sum_minutes) AS sum_minutes,
    sum(sum_data_mb) AS sum_data_mb,
    NOT EXISTS (FROM dated_reports WHERE cell_lac_id = used.cell_lac_id) AS never_reports
FROM parse_usage_numbers used
WHERE cell_lac_id IS NOT NULL AND mon IS NOT NULL
    AND NOT EXISTS (FROM dated_reports WHERE cell_lac_id = used.cell_lac_id AND t_date_month = mon)
GROUP BY cell_lac_id, mon
