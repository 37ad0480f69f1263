SELECT 'left' AS side, row_pos AS row_no, id AS main_id FROM (
  SELECT *, count(*) FILTER (WHERE status = 'active') OVER (PARTITION BY id) AS hits FROM legacy_duplicates)
WHERE status = 'active' AND hits = 1
UNION ALL SELECT 'right', sheet_row, employee_id FROM (
  SELECT *, count(*) FILTER (WHERE employee_status = 'active') OVER (PARTITION BY employee_id) AS hits FROM target_duplicates)
WHERE employee_status = 'active' AND hits = 1
