-- Both surveys, with the contact date parsed.
SELECT
    split, sk_id, csi, contact_date,
    CASE WHEN regexp_full_match(contact_date, ' *\d\d?\.\d\d? *')
        THEN try_strptime(trim(contact_date) || '.2000', '%d.%m.%Y') END AS dated
FROM (
    SELECT 'train' AS split, * FROM subs_csi_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM subs_csi_test
)
