-- The snapshots with their date and measures parsed; missing values are null.
SELECT
    sk_id, snap_date,
    CASE WHEN regexp_full_match(snap_date, ' *\d\d?\.\d\d?\.\d\d *')
        THEN try_strptime(trim(snap_date), '%d.%m.%y') END AS dated,
    COLUMNS('^(base_type|act|arpu_group|.*_type_id|com_cat_(1|2|3|7|25|26|34))$'),
    [
        replace(text, ',', '.')::DOUBLE + 0
        FOR text IN [
            COLUMNS(
                '^(revenue|itc|vas|rent_channel|roam|cost|com_cat_(8|1[7-9]|2[0-47-9]|3[0-3]))$'
            )
        ]
        IF regexp_full_match(text, ' *[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(replace(text, ',', '.') AS DOUBLE))
    ][1] AS "\0"
FROM subs_features
