-- The usage rows with their date and measures parsed; missing values are null.
SELECT
    sk_id, cell_lac_id, mon,
    list_count([sum_minutes, sum_data_mb, sum_data_min]) AS n_texts,
    CASE WHEN regexp_full_match(mon, ' *\d\d?\.\d\d? *')
        THEN try_strptime(trim(mon) || '.2000', '%d.%m.%Y') END AS dated,
    [
        replace(text, ',', '.')::DOUBLE + 0
        FOR text IN [COLUMNS('^sum_.*')]
        IF regexp_full_match(text, ' *[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(replace(text, ',', '.') AS DOUBLE))
    ][1] AS "\0"
FROM subs_bs_consumption
