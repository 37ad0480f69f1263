SELECT 'left' AS side, row_pos AS row_no FROM legacy_missing
UNION ALL SELECT 'right', sheet_row FROM target_missing
