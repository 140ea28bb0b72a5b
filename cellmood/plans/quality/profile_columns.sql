-- uses: typed_surveys, typed_snapshots, typed_usage, typed_sessions, typed_reports
WITH stored AS (
    SELECT 'subs_csi_train' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
    FROM subs_csi_train
    UNION ALL BY NAME
    SELECT 'subs_csi_test' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
    FROM subs_csi_test
    UNION ALL BY NAME
    SELECT 'subs_features' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
    FROM subs_features
    UNION ALL BY NAME
    SELECT 'subs_bs_consumption' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
    FROM subs_bs_consumption
    UNION ALL BY NAME
    SELECT 'subs_bs_voice_session' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
    FROM subs_bs_voice_session
    UNION ALL BY NAME
    SELECT 'subs_bs_data_session' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
    FROM subs_bs_data_session
    UNION ALL BY NAME
    SELECT 'bs_daily_kpi' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
    FROM bs_daily_kpi
),
readable AS (
    SELECT 'subs_csi_train' AS table_name, count(COLUMNS(*)) FROM (
        SELECT sk_id, csi, dated AS contact_date FROM typed_surveys WHERE split = 'train'
    )
    UNION ALL BY NAME
    SELECT 'subs_csi_test' AS table_name, count(COLUMNS(*)) FROM (
        SELECT sk_id, dated AS contact_date FROM typed_surveys WHERE split = 'test'
    )
    UNION ALL BY NAME
    SELECT 'subs_features' AS table_name, count(COLUMNS(*)) FROM (
        SELECT * REPLACE (dated AS snap_date) FROM typed_snapshots
    )
    UNION ALL BY NAME
    SELECT 'subs_bs_consumption' AS table_name, count(COLUMNS(*)) FROM (
        SELECT * REPLACE (dated AS mon) FROM typed_usage
    )
    UNION ALL BY NAME
    SELECT 'subs_bs_voice_session' AS table_name, count(COLUMNS(*)) FROM (
        SELECT *, dated AS start_time, amount AS voice_dur_min
        FROM typed_sessions WHERE kind = 'voice'
    )
    UNION ALL BY NAME
    SELECT 'subs_bs_data_session' AS table_name, count(COLUMNS(*)) FROM (
        SELECT *, dated AS start_time, amount AS data_vol_mb FROM typed_sessions WHERE kind = 'data'
    )
    UNION ALL BY NAME
    SELECT 'bs_daily_kpi' AS table_name, count(COLUMNS(*)) FROM (
        SELECT * REPLACE (dated AS t_date) FROM typed_reports
    )
)
SELECT
    table_name, column_name,
    CASE cell[1] WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' ELSE 'string' END
        AS data_type,
    count(*) AS n_rows,
    count(cell[2]) AS n_filled,
    count(DISTINCT cell) AS n_distinct,
    n_filled - n_readable AS n_unreadable
FROM (FROM stored UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name)))))
JOIN (FROM readable UNPIVOT (n_readable FOR column_name IN (COLUMNS(* EXCLUDE (table_name)))))
    USING (table_name, column_name)
GROUP BY table_name, column_name, data_type, n_readable
