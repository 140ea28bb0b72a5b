-- uses: dated_reports
SELECT cell_lac_id, t_date, t_date_month, t_date_day, dated IS NULL AS was_filled
FROM dated_reports
