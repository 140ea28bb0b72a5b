SELECT
    column_name, code_value,
    count(*) AS n_rows,
    count(DISTINCT sk_id) AS n_subscribers,
    count(DISTINCT sk_id) FILTER (csi = 1) AS n_dissatisfied,
    n_dissatisfied / n_subscribers AS dissatisfied_share
FROM subs_features UNPIVOT INCLUDE NULLS (
    code_value FOR column_name IN (
        COLUMNS('^(base_type|act|arpu_group|.*_type_id|com_cat_(1|2|3|7|25|26|34))$')
    )
)
JOIN subs_csi_train USING (sk_id)
WHERE csi IN (0, 1)
GROUP BY column_name, code_value
