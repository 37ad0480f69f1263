, aside AS (
  SELECT row_pos, id, 'missing_id' AS reason, full_name, mail_address, card_number, birth_date, phone FROM legacy_missing
  UNION ALL SELECT row_pos, id, 'duplicate_id', full_name, mail_address, card_number, birth_date, phone FROM legacy_duplicates
),
scored AS (
  SELECT a.row_pos, t.employee_id,
    CAST(a.full_name = t.full_name AND a.full_name NOT IN ('', 'nan') AS INTEGER) + CAST(a.mail_address = t.email AND a.mail_address NOT IN ('', 'nan') AS INTEGER)
    + CAST(a.card_number = t.card_no AND a.card_number NOT IN ('', 'nan') AS INTEGER) + CAST(a.phone = t.phone_number AND a.phone NOT IN ('', 'nan') AS INTEGER)
    + CAST(a.birth_date = t.birthdate AND try_strptime(a.birth_date, '%Y-%m-%d') IS NOT NULL AS INTEGER) AS equal_fields
  FROM aside a, target_prepared t
),
best AS (
  SELECT row_pos, min(employee_id) AS found_id, equal_fields FROM scored
  WHERE equal_fields >= 3 GROUP BY row_pos, equal_fields QUALIFY equal_fields = max(equal_fields) OVER (PARTITION BY row_pos) AND count(*) = 1
)
SELECT a.row_pos, a.id AS given_id, a.reason, b.found_id, b.equal_fields,
  CASE WHEN b.found_id IS NOT NULL THEN b.found_id IN (SELECT right_id FROM cw) END AS linked
FROM aside a LEFT JOIN best b USING (row_pos)
