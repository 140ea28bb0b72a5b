-- uses: parse_usage_numbers
WITH monthly AS (
    SELECT sk_id, mon, sum(COLUMNS('^sum_.*'))
    FROM parse_usage_numbers WHERE mon IS NOT NULL GROUP BY sk_id, mon
),
statistics AS (
    PIVOT (FROM monthly UNPIVOT (x FOR name IN (COLUMNS('^sum_.*'))))
    ON name IN (sum_minutes, sum_data_mb, sum_data_min)
    USING
        count(x) AS count, avg(x) AS mean, max(x) AS max, min(x) AS min, sum(x) AS sum,
        mode(round(x, 6) ORDER BY x) AS mode
    GROUP BY sk_id
)
SELECT *
FROM monthly JOIN (SELECT sk_id, COLUMNS('^sum_.*') AS "_\0" FROM statistics) USING (sk_id)
