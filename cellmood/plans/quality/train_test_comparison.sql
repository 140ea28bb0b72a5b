-- uses: typed_surveys, typed_snapshots
WITH cells AS (
    SELECT split = 'train' AS is_train, column_name, x IS NULL AS is_missing, coalesce(x, 0) AS x
    FROM typed_snapshots UNPIVOT INCLUDE NULLS (
        x FOR column_name IN (
            COLUMNS(
                '^(revenue|itc|vas|rent_channel|roam|cost|com_cat_(8|1[7-9]|2[0-47-9]|3[0-3]))$'
            )
        )
    )
    JOIN typed_surveys USING (sk_id)
)
SELECT
    column_name,
    count(*) FILTER (is_train) AS n_train,
    count(*) FILTER (NOT is_train) AS n_test,
    count(*) FILTER (is_missing AND is_train) AS missing_train,
    count(*) FILTER (is_missing AND NOT is_train) AS missing_test,
    avg(x) FILTER (is_train) AS mean_train,
    avg(x) FILTER (NOT is_train) AS mean_test,
    median(x) FILTER (is_train) AS median_train,
    median(x) FILTER (NOT is_train) AS median_test,
    stddev_samp(x) FILTER (is_train) AS std_train,
    stddev_samp(x) FILTER (NOT is_train) AS std_test,
    (mean_test - mean_train) / nullif(std_train, 0) AS mean_shift
FROM cells GROUP BY column_name
