-- uses: packed_rows, matrix_codes
SELECT
    split, sk_id, snap_date_month, csi, contact_date_day,
    matrix_codes.* EXCLUDE (split, sk_id, snap_date_month),
    packed_rows.* EXCLUDE (
        split, sk_id, snap_date_month, csi, contact_date_day, base_type, act, arpu_group,
        device_type_id, internet_type_id, com_cat_1, com_cat_2, com_cat_3, com_cat_7,
        com_cat_25, com_cat_26, com_cat_34
    )
FROM packed_rows JOIN matrix_codes USING (split, sk_id, snap_date_month)
