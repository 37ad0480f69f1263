SELECT 'left' AS side, l.row_pos AS row_no, l.id AS main_id, coalesce(c.id_key, '') AS id_key,
  coalesce(c.matching_source, '') AS matching_source FROM legacy_prepared l LEFT JOIN cw c ON c.left_id = l.id
UNION ALL SELECT 'right', r.sheet_row, r.employee_id, coalesce(c.id_key, ''), coalesce(c.matching_source, '')
FROM target_prepared r LEFT JOIN cw c ON c.right_id = r.employee_id
