-- uses: report_measures
SELECT
    cell_lac_id, t_date, backfilled_2g, backfilled_3g,
    kpis.cell_availability_2g_sum, kpis.cell_availability_3g_sum, kpis.cell_availability_4g_sum
FROM report_measures
