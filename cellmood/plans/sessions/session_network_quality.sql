-- uses: typed_sessions, report_measures
WITH rates AS (
    SELECT
        cell_lac_id AS cell, dated::DATE AS reported,
        avg(kpis.drop_rate_2g_sum) AS drop_rate_2g,
        avg(kpis.blocking_rate_3g_sum) AS blocking_rate_3g,
        avg(kpis.blocking_rate_lte_sum) AS blocking_rate_lte
    FROM report_measures GROUP BY ALL
)
SELECT
    sk_id, month(dated)::INT AS start_time_month,
    count(*) AS n_sessions,
    count(cell) AS n_matched,
    sum(if(cell IS NULL, 0, amount)) AS matched_mb,
    sum(COLUMNS('.*_rate_.*') * amount) / matched_mb AS "\0"
FROM typed_sessions LEFT JOIN rates ON cell = cell_lac_id AND reported = dated::DATE
WHERE kind = 'data' AND dated IS NOT NULL AND amount > 0
GROUP BY sk_id, start_time_month
