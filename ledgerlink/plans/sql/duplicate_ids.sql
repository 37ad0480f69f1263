SELECT 'left' AS side, row_pos AS row_no, id AS main_id, CAST(id_rows AS BIGINT) AS id_rows FROM legacy_duplicates
UNION ALL SELECT 'right', sheet_row, employee_id, CAST(id_rows AS BIGINT) FROM target_duplicates
