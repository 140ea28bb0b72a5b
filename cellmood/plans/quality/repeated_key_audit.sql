-- uses: typed_snapshots, typed_usage, typed_reports
WITH keyed AS (
    SELECT 'subs_features' AS table_name, [sk_id, month(dated)] AS key, stored::VARCHAR AS content
    FROM subs_features stored
    LEFT JOIN (SELECT DISTINCT snap_date, dated FROM typed_snapshots) USING (snap_date)
    UNION ALL
    SELECT 'subs_bs_consumption', [sk_id, cell_lac_id, month(dated)], stored::VARCHAR
    FROM subs_bs_consumption stored
    LEFT JOIN (SELECT DISTINCT mon, dated FROM typed_usage) USING (mon)
    UNION ALL
    SELECT 'bs_daily_kpi', [cell_lac_id, month(dated), day(dated)], stored::VARCHAR
    FROM bs_daily_kpi stored
    LEFT JOIN (SELECT DISTINCT t_date, dated FROM typed_reports) USING (t_date)
),
keys AS (
    SELECT
        table_name, list_count(key) = len(key) AS is_whole,
        count(*) AS n, count(DISTINCT content) AS n_contents
    FROM keyed GROUP BY table_name, key
)
SELECT
    table_name,
    sum(n)::BIGINT AS n_rows,
    sum(if(is_whole, 0, n))::BIGINT AS n_keyless,
    count(*) FILTER (is_whole) AS n_keys,
    count(*) FILTER (is_whole AND n > 1) AS n_repeated,
    count(*) FILTER (is_whole AND n_contents > 1) AS n_conflicting,
    max(if(is_whole, n, 0)) AS max_rows
FROM keys GROUP BY table_name
