-- Voice and data sessions together, with start and amount parsed; missing values are null.
SELECT
    kind, sk_id, cell_lac_id,
    CASE WHEN regexp_full_match(start_time, ' *\d\d?\.\d\d? \d\d?:\d\d?:\d\d? *')
        THEN try_strptime('2000 ' || trim(start_time), '%Y %d.%m %H:%M:%S') END AS dated,
    [
        replace(text, ',', '.')::DOUBLE + 0
        FOR text IN [coalesce(voice_dur_min, data_vol_mb)]
        IF regexp_full_match(text, ' *[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(replace(text, ',', '.') AS DOUBLE))
    ][1] AS amount
FROM (
    SELECT 'voice' AS kind, * FROM subs_bs_voice_session
    UNION ALL BY NAME
    SELECT 'data' AS kind, * FROM subs_bs_data_session
)
