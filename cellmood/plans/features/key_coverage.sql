-- uses: typed_surveys, prepare_snapshots, parse_usage_numbers, joined_rows
WITH staged AS (
    SELECT split, 'survey' AS stage, sk_id FROM typed_surveys
    UNION ALL
    SELECT split, 'snapshots', sk_id FROM prepare_snapshots
    UNION ALL
    SELECT split, 'usage', snapshot.sk_id
    FROM prepare_snapshots snapshot
    LEFT JOIN parse_usage_numbers used ON used.sk_id = snapshot.sk_id AND mon = snap_date_month
    WHERE split = 'test' OR mon IS NOT NULL
    UNION ALL
    SELECT split, 'kpis', sk_id FROM joined_rows
),
stages AS (
    SELECT split, unnest(['survey', 'snapshots', 'usage', 'kpis']) AS stage, unnest(range(4)) AS nth
    FROM (VALUES ('train'), ('test')) splits (split)
)
SELECT
    split, stage,
    count(sk_id) AS n_rows,
    count(DISTINCT sk_id) AS n_subscribers,
    coalesce(lag(n_subscribers) OVER (PARTITION BY split ORDER BY nth) - n_subscribers, 0) AS n_lost
FROM stages LEFT JOIN staged USING (split, stage)
GROUP BY split, stage, nth
