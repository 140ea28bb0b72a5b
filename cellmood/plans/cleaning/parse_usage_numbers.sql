-- uses: typed_usage
SELECT
    sk_id, cell_lac_id, month(dated)::INT AS mon,
    coalesce(COLUMNS('^sum_.*'), 0) AS "\0",
    (n_texts - list_count([sum_minutes, sum_data_mb, sum_data_min]))::INT AS n_unreadable
FROM typed_usage
