-- uses: report_measures
WITH cells AS (
    SELECT
        cell_lac_id,
        count(DISTINCT sk_id) AS n_subscribers,
        count(DISTINCT sk_id) FILTER (csi = 1) AS n_dissatisfied,
        n_dissatisfied / n_subscribers AS dissatisfied_share
    FROM subs_bs_consumption JOIN subs_csi_train USING (sk_id)
    WHERE csi IN (0, 1) AND cell_lac_id IS NOT NULL
    GROUP BY cell_lac_id
),
rates AS (
    SELECT
        cell_lac_id,
        avg(kpis.drop_rate_2g_sum) AS drop_rate_2g,
        avg(kpis.blocking_rate_3g_sum) AS blocking_rate_3g,
        avg(kpis.blocking_rate_lte_sum) AS blocking_rate_lte
    FROM report_measures GROUP BY cell_lac_id
)
SELECT
    cell_lac_id,
    row_number() OVER (ORDER BY n_dissatisfied DESC, n_subscribers, cell_lac_id) AS rank_no,
    * EXCLUDE (cell_lac_id)
FROM cells LEFT JOIN rates USING (cell_lac_id)
