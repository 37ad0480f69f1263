SELECT 'left' AS side, row_pos AS row_no, id AS main_id FROM legacy_prepared WHERE id NOT IN (SELECT left_id FROM cw)
UNION ALL SELECT 'right', sheet_row, employee_id FROM target_prepared WHERE employee_id NOT IN (SELECT right_id FROM cw)
