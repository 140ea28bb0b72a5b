-- The daily cell reports with their date and KPIs parsed; missing values are null.
SELECT
    cell_lac_id, t_date,
    CASE WHEN regexp_full_match(t_date, ' *\d\d?\.\d\d? *')
        THEN try_strptime(trim(t_date) || '.2000', '%d.%m.%Y') END AS dated,
    [
        replace(text, ',', '.')::DOUBLE + 0
        FOR text IN [COLUMNS(* EXCLUDE (cell_lac_id, t_date))]
        IF regexp_full_match(text, ' *[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(replace(text, ',', '.') AS DOUBLE))
    ][1] AS "\0"
FROM bs_daily_kpi
