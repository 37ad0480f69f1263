, tried AS (
  SELECT 'left' AS side, row_pos AS row_no, 'birth_date' AS field, l1.birth_date AS raw, l2.birth_date AS kept FROM l1 JOIN l2 USING (row_pos)
  UNION ALL SELECT 'left', row_pos, 'hire_date', l1.hire_date, l2.hire_date FROM l1 JOIN l2 USING (row_pos)
  UNION ALL SELECT 'right', sheet_row, 'birthdate', r1.birthdate, r2.birthdate FROM r1 JOIN r2 USING (sheet_row)
  UNION ALL SELECT 'right', sheet_row, 'hire_date', r1.hire_date, r2.hire_date FROM r1 JOIN r2 USING (sheet_row)
)
SELECT side, row_no, field, raw, kept FROM tried WHERE raw <> '' AND try_strptime(kept, '%Y-%m-%d') IS NULL
