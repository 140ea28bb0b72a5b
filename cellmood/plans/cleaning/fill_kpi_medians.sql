-- uses: typed_reports
SELECT
    cell_lac_id, t_date,
    (42 - list_count([*COLUMNS(* EXCLUDE (cell_lac_id, t_date, dated))]))::INT AS n_missing,
    coalesce(
        COLUMNS(* EXCLUDE (cell_lac_id, t_date, dated)),
        median(COLUMNS(* EXCLUDE (cell_lac_id, t_date, dated))) OVER ()
    ) AS "\0"
FROM typed_reports
