-- uses: report_measures
SELECT cell_lac_id, t_date_month, sum(COLUMNS(* EXCLUDE (cell_lac_id, t_date_month)))
FROM (SELECT cell_lac_id, t_date_month, kpis.* FROM report_measures)
WHERE cell_lac_id IS NOT NULL
GROUP BY cell_lac_id, t_date_month
