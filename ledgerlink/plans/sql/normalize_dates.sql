SELECT 'left' AS side, l1.row_pos AS row_no, l1.birth_date AS raw, l2.birth_date AS value FROM l1 JOIN l2 USING (row_pos)
UNION ALL SELECT 'right', r1.sheet_row, r1.birthdate, r2.birthdate FROM r1 JOIN r2 USING (sheet_row)
