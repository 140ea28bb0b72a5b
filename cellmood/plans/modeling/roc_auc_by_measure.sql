-- The AUC as a rank sum, tied values sharing their mean rank.
-- uses: filled_snapshots
WITH ranked AS (
    SELECT
        column_name, csi,
        rank() OVER (PARTITION BY column_name ORDER BY x)
            + (count(*) OVER (PARTITION BY column_name, x) - 1) / 2 AS mean_rank
    FROM filled_snapshots UNPIVOT (
        x FOR column_name IN (
            COLUMNS(
                '^(revenue|itc|vas|rent_channel|roam|cost|com_cat_(8|1[7-9]|2[0-47-9]|3[0-3]))$'
            )
        )
    )
    JOIN subs_csi_train USING (sk_id)
    WHERE csi IN (0, 1)
)
SELECT
    column_name,
    count(*) FILTER (csi = 1) AS n_positive,
    count(*) FILTER (csi = 0) AS n_negative,
    (avg(mean_rank) FILTER (csi = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc
FROM ranked GROUP BY column_name
