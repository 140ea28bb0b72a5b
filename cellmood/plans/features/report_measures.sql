-- The 14 measures of each daily report, in a struct named kpis.
-- uses: dated_reports
WITH filled AS (
    SELECT
        cell_lac_id, t_date, dated, t_date_month,
        coalesce(COLUMNS(* EXCLUDE (cell_lac_id, t_date, dated, t_date_month)), 0) AS "\0"
    FROM dated_reports
)
SELECT
    cell_lac_id, t_date, dated, t_date_month,
    cell_availability_2g = 0 AND (cell_availability_3g != 0 OR cell_availability_4g != 0)
        AS backfilled_2g,
    cell_availability_3g = 0 AND cell_availability_4g != 0 AS backfilled_3g,
    {
        cell_availability_2g_sum:
            ifnull(nullif(if(backfilled_2g, 1, cell_availability_2g) + cssr_2g + pssr_2g, 0), 0.5),
        cell_availability_3g_sum:
            ifnull(nullif(if(backfilled_3g, 1, cell_availability_3g) + cssr_3g + pssr_3g, 0), 0.5),
        cell_availability_4g_sum: ifnull(nullif(cell_availability_4g + pssr_lte, 0), 0.5),
        drop_rate_2g_sum: tbf_drop_rate_2g + tch_drop_rate_2g,
        blocking_rate_3g_sum: rab_cs_blocking_rate_3g + rab_cs_drop_rate_3g
            + rab_ps_blocking_rate_3g + rab_ps_drop_rate_3g + rrc_blocking_rate_3g,
        blocking_rate_lte_sum: erab_ps_blocking_rate_lte + erab_ps_blocking_rate_plmn_lte
            + erab_ps_drop_rate_lte + rrc_blocking_rate_lte,
        part_cqi_lte: part_cqi_qpsk_lte + part_mcs_qpsk_lte,
        rbu_avail: rbu_avail_dl + rbu_avail_ul,
        rbu_other_lte: rbu_other_dl + rbu_other_ul,
        rbu_own_lte: rbu_own_dl + rbu_own_ul,
        volume_lte: ul_volume_lte + dl_volume_lte,
        volume_3g: total_dl_volume_3g + total_ul_volume_3g,
        sho_factor: sho_factor,
        util_ce_dl_3g: util_ce_dl_3g
    } AS kpis
FROM filled
