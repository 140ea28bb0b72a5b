-- uses: filled_snapshots
WITH listed AS (
    SELECT sk_id, [
        *COLUMNS('^(revenue|itc|vas|rent_channel|roam|cost|com_cat_(8|1[7-9]|2[0-47-9]|3[0-3]))$')
    ] AS measures
    FROM filled_snapshots
),
cells AS (SELECT sk_id, unnest(measures) AS x, generate_subscripts(measures, 1) AS nth FROM listed),
described AS (
    SELECT
        sk_id, nth, count(*) AS stat_count, avg(x) AS stat_mean, max(x) AS stat_max,
        min(x) AS stat_min, sum(x) AS stat_sum, mode(x ORDER BY x) AS stat_mode
    FROM cells GROUP BY sk_id, nth
)
SELECT sk_id, stat_count, list(COLUMNS(* EXCLUDE (sk_id, nth, stat_count)) ORDER BY nth)
FROM described GROUP BY sk_id, stat_count
