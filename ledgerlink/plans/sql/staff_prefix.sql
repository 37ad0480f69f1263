-- The staff reconciliation stated as DuckDB SQL over the input tables: text
-- conversion, trimming and lowercasing, mapped columns, dates, collapsing of
-- equal rows, recoding, missing and duplicate main IDs, the supervisor
-- lookup, first row per join key, "pivot" matches, the crosswalk and its
-- ambiguity.  Each query file in this folder is a final SELECT after it.
WITH
l1 AS (
  SELECT row_pos,
    lower(regexp_replace(coalesce(id, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS id,
    lower(regexp_replace(coalesce(first_name, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS first_name,
    lower(regexp_replace(coalesce(last_name, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS last_name,
    lower(regexp_replace(coalesce(mail_address, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS mail_address,
    lower(regexp_replace(coalesce(supervisor_id, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS supervisor_id,
    lower(regexp_replace(coalesce(card_number, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS card_number,
    lower(regexp_replace(coalesce(birth_date, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS birth_date,
    lower(regexp_replace(coalesce(phone, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS phone,
    lower(regexp_replace(coalesce(city, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS city,
    lower(regexp_replace(coalesce(status, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS status,
    lower(regexp_replace(coalesce(marital_status, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS marital_status,
    lower(regexp_replace(coalesce(gender, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS gender,
    lower(regexp_replace(coalesce(office, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS office,
    lower(regexp_replace(coalesce(hire_date, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS hire_date,
    lower(regexp_replace(coalesce(salary, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS salary
  FROM hr_legacy
),
l2 AS (
  SELECT row_pos, id,
    concat_ws(' ', nullif(first_name, ''), nullif(last_name, '')) AS full_name,
    mail_address, supervisor_id,
    rtrim(regexp_replace(card_number, '(.{4})', '\1 ', 'g'), ' ') AS card_number,
    CASE WHEN birth_date = '' THEN ''
      WHEN regexp_matches(birth_date, '^(\d{4}/\d{1,2}/\d{1,2}|\d{4}-\d{1,2}-\d{1,2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$') AND try_strptime(regexp_extract(birth_date, '^(\d{4})[/-](\d{1,2})[/-](\d{1,2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$', 1) || '-' || regexp_extract(birth_date, '^(\d{4})[/-](\d{1,2})[/-](\d{1,2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$', 2) || '-' || regexp_extract(birth_date, '^(\d{4})[/-](\d{1,2})[/-](\d{1,2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$', 3), '%Y-%m-%d') IS NOT NULL
      THEN strftime(try_strptime(regexp_extract(birth_date, '^(\d{4})[/-](\d{1,2})[/-](\d{1,2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$', 1) || '-' || regexp_extract(birth_date, '^(\d{4})[/-](\d{1,2})[/-](\d{1,2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$', 2) || '-' || regexp_extract(birth_date, '^(\d{4})[/-](\d{1,2})[/-](\d{1,2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$', 3), '%Y-%m-%d'), '%Y-%m-%d') ELSE split_part(birth_date, ' ', 1) END AS birth_date,
    phone, gender, status, marital_status, city,
    CASE WHEN hire_date = '' THEN ''
      WHEN regexp_matches(hire_date, '^(\d{4}/\d{1,2}/\d{1,2}|\d{4}-\d{1,2}-\d{1,2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$') AND try_strptime(regexp_extract(hire_date, '^(\d{4})[/-](\d{1,2})[/-](\d{1,2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$', 1) || '-' || regexp_extract(hire_date, '^(\d{4})[/-](\d{1,2})[/-](\d{1,2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$', 2) || '-' || regexp_extract(hire_date, '^(\d{4})[/-](\d{1,2})[/-](\d{1,2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$', 3), '%Y-%m-%d') IS NOT NULL
      THEN strftime(try_strptime(regexp_extract(hire_date, '^(\d{4})[/-](\d{1,2})[/-](\d{1,2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$', 1) || '-' || regexp_extract(hire_date, '^(\d{4})[/-](\d{1,2})[/-](\d{1,2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$', 2) || '-' || regexp_extract(hire_date, '^(\d{4})[/-](\d{1,2})[/-](\d{1,2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$', 3), '%Y-%m-%d'), '%Y-%m-%d') ELSE split_part(hire_date, ' ', 1) END AS hire_date,
    salary, mail_address AS mail_address_1, office, '' AS virtual_field_1
  FROM l1
),
rule_lines AS (
  SELECT lower(trim(side)) AS side,
    lower(regexp_replace(regexp_replace(file_name, '^.*[/\\]', ''), '\.[^.]*$', '')) AS field,
    lower(regexp_replace(coalesce(src, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS src,
    lower(regexp_replace(coalesce(dest, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS dest, line_no, file_name
  FROM recode_rules
),
rules AS (
  SELECT side, field, src, first(dest ORDER BY line_no DESC, file_name DESC) AS dest
  FROM rule_lines
  WHERE (side = 'left' AND field IN ('id', 'full_name', 'mail_address', 'supervisor_id', 'card_number', 'birth_date', 'phone', 'gender', 'status', 'marital_status', 'city', 'hire_date', 'salary', 'mail_address_1', 'office', 'virtual_field_1'))
     OR (side = 'right' AND field IN ('employee_id', 'full_name', 'email', 'supervisor_email', 'card_no', 'birthdate', 'phone_number', 'employee_status', 'matrimony', 'city_of_birth', 'hire_date', 'salary', 'alt_email', 'virtual_field_2', 'cost_center'))
  GROUP BY side, field, src
),
l3 AS (
  SELECT min(row_pos) AS row_pos, count(*) AS copies, id, full_name, mail_address, supervisor_id, card_number, birth_date, phone, gender, status, marital_status, city, hire_date, salary, mail_address_1, office, virtual_field_1
  FROM l2 GROUP BY id, full_name, mail_address, supervisor_id, card_number, birth_date, phone, gender, status, marital_status, city, hire_date, salary, mail_address_1, office, virtual_field_1
),
l4 AS (
  SELECT l3.* REPLACE (coalesce(rs.dest, l3.status) AS status, coalesce(rm.dest, l3.marital_status) AS marital_status)
  FROM l3
  LEFT JOIN rules rs ON rs.side = 'left' AND rs.field = 'status' AND rs.src = l3.status
  LEFT JOIN rules rm ON rm.side = 'left' AND rm.field = 'marital_status' AND rm.src = l3.marital_status
),
l5 AS (SELECT *, count(*) OVER (PARTITION BY id) AS id_rows FROM l4 WHERE id <> ''),
legacy_missing AS (SELECT * FROM l4 WHERE id = ''),
legacy_duplicates AS (SELECT * FROM l5 WHERE id_rows > 1),
legacy_kept AS (SELECT * EXCLUDE (id_rows) FROM l5 WHERE id_rows = 1),
legacy_prepared AS (
  SELECT k.* EXCLUDE (copies) REPLACE (coalesce(s.mail_address, '') AS supervisor_id)
  FROM legacy_kept k LEFT JOIN legacy_kept s ON s.id = k.supervisor_id
),
r1 AS (
  SELECT sheet_row,
    lower(regexp_replace(coalesce(employee_id, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS employee_id,
    lower(regexp_replace(coalesce(full_name, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS full_name,
    lower(regexp_replace(coalesce(email, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS email,
    lower(regexp_replace(coalesce(alt_email, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS alt_email,
    lower(regexp_replace(coalesce(supervisor_email, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS supervisor_email,
    lower(regexp_replace(coalesce(card_no, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS card_no,
    lower(regexp_replace(coalesce(birthdate, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS birthdate,
    translate(lower(regexp_replace(coalesce(phone_number, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')), '()-', '') AS phone_number,
    lower(regexp_replace(coalesce(employee_status, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS employee_status,
    lower(regexp_replace(coalesce(matrimony, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS matrimony,
    lower(regexp_replace(coalesce(city_of_birth, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS city_of_birth,
    lower(regexp_replace(coalesce(cost_center, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS cost_center,
    lower(regexp_replace(coalesce(strftime(timezone('UTC', hire_date), '%Y/%m/%d'), ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS hire_date,
    lower(regexp_replace(coalesce(CAST(CAST(salary AS DECIMAL(18,2)) AS VARCHAR), ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS salary
  FROM hr_target
),
r2 AS (
  SELECT sheet_row, employee_id, full_name, email, supervisor_email, card_no,
    CASE WHEN birthdate = '' THEN ''
      WHEN regexp_matches(birthdate, '^(\d{1,2})-([a-z]{3})-(\d{4})$') AND try_strptime(regexp_extract(birthdate, '^(\d{1,2})-([a-z]{3})-(\d{4})$', 3) || '-' || CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], regexp_extract(birthdate, '^(\d{1,2})-([a-z]{3})-(\d{4})$', 2)) AS VARCHAR) || '-' || regexp_extract(birthdate, '^(\d{1,2})-([a-z]{3})-(\d{4})$', 1), '%Y-%m-%d') IS NOT NULL
      THEN strftime(try_strptime(regexp_extract(birthdate, '^(\d{1,2})-([a-z]{3})-(\d{4})$', 3) || '-' || CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], regexp_extract(birthdate, '^(\d{1,2})-([a-z]{3})-(\d{4})$', 2)) AS VARCHAR) || '-' || regexp_extract(birthdate, '^(\d{1,2})-([a-z]{3})-(\d{4})$', 1), '%Y-%m-%d'), '%Y-%m-%d')
      WHEN regexp_matches(birthdate, '^(\d{4}/\d{1,2}/\d{1,2}|\d{4}-\d{1,2}-\d{1,2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$') AND try_strptime(regexp_extract(birthdate, '^(\d{4})[/-](\d{1,2})[/-](\d{1,2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$', 1) || '-' || regexp_extract(birthdate, '^(\d{4})[/-](\d{1,2})[/-](\d{1,2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$', 2) || '-' || regexp_extract(birthdate, '^(\d{4})[/-](\d{1,2})[/-](\d{1,2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$', 3), '%Y-%m-%d') IS NOT NULL
      THEN strftime(try_strptime(regexp_extract(birthdate, '^(\d{4})[/-](\d{1,2})[/-](\d{1,2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$', 1) || '-' || regexp_extract(birthdate, '^(\d{4})[/-](\d{1,2})[/-](\d{1,2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$', 2) || '-' || regexp_extract(birthdate, '^(\d{4})[/-](\d{1,2})[/-](\d{1,2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$', 3), '%Y-%m-%d'), '%Y-%m-%d') ELSE split_part(birthdate, ' ', 1) END AS birthdate,
    phone_number, employee_status, matrimony, city_of_birth,
    CASE WHEN hire_date = '' THEN ''
      WHEN regexp_matches(hire_date, '^(\d{1,2})-([a-z]{3})-(\d{4})$') AND try_strptime(regexp_extract(hire_date, '^(\d{1,2})-([a-z]{3})-(\d{4})$', 3) || '-' || CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], regexp_extract(hire_date, '^(\d{1,2})-([a-z]{3})-(\d{4})$', 2)) AS VARCHAR) || '-' || regexp_extract(hire_date, '^(\d{1,2})-([a-z]{3})-(\d{4})$', 1), '%Y-%m-%d') IS NOT NULL
      THEN strftime(try_strptime(regexp_extract(hire_date, '^(\d{1,2})-([a-z]{3})-(\d{4})$', 3) || '-' || CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], regexp_extract(hire_date, '^(\d{1,2})-([a-z]{3})-(\d{4})$', 2)) AS VARCHAR) || '-' || regexp_extract(hire_date, '^(\d{1,2})-([a-z]{3})-(\d{4})$', 1), '%Y-%m-%d'), '%Y-%m-%d')
      WHEN regexp_matches(hire_date, '^(\d{4}/\d{1,2}/\d{1,2}|\d{4}-\d{1,2}-\d{1,2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$') AND try_strptime(regexp_extract(hire_date, '^(\d{4})[/-](\d{1,2})[/-](\d{1,2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$', 1) || '-' || regexp_extract(hire_date, '^(\d{4})[/-](\d{1,2})[/-](\d{1,2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$', 2) || '-' || regexp_extract(hire_date, '^(\d{4})[/-](\d{1,2})[/-](\d{1,2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$', 3), '%Y-%m-%d') IS NOT NULL
      THEN strftime(try_strptime(regexp_extract(hire_date, '^(\d{4})[/-](\d{1,2})[/-](\d{1,2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$', 1) || '-' || regexp_extract(hire_date, '^(\d{4})[/-](\d{1,2})[/-](\d{1,2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$', 2) || '-' || regexp_extract(hire_date, '^(\d{4})[/-](\d{1,2})[/-](\d{1,2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$', 3), '%Y-%m-%d'), '%Y-%m-%d') ELSE split_part(hire_date, ' ', 1) END AS hire_date,
    salary, alt_email, '' AS virtual_field_2, cost_center
  FROM r1
),
r3 AS (
  SELECT min(sheet_row) AS sheet_row, count(*) AS copies, employee_id, full_name, email, supervisor_email, card_no, birthdate, phone_number, employee_status, matrimony, city_of_birth, hire_date, salary, alt_email, virtual_field_2, cost_center
  FROM r2 GROUP BY employee_id, full_name, email, supervisor_email, card_no, birthdate, phone_number, employee_status, matrimony, city_of_birth, hire_date, salary, alt_email, virtual_field_2, cost_center
),
r4 AS (
  SELECT r3.* REPLACE (coalesce(rm.dest, r3.matrimony) AS matrimony)
  FROM r3 LEFT JOIN rules rm ON rm.side = 'right' AND rm.field = 'matrimony' AND rm.src = r3.matrimony
),
r5 AS (SELECT *, count(*) OVER (PARTITION BY employee_id) AS id_rows FROM r4 WHERE employee_id <> ''),
target_missing AS (SELECT * FROM r4 WHERE employee_id = ''),
target_duplicates AS (SELECT * FROM r5 WHERE id_rows > 1),
target_prepared AS (SELECT * EXCLUDE (id_rows, copies) FROM r5 WHERE id_rows = 1),
pivot_keys AS (
  SELECT 'employee_id_match' AS "pivot", 0 AS rk, 'left' AS side, id AS key_value, row_pos AS row_no, id AS main_id
  FROM legacy_prepared
  UNION ALL SELECT 'email_match', 1, 'left', mail_address, row_pos, id FROM legacy_prepared
  UNION ALL SELECT 'employee_id_match', 0, 'right', employee_id, sheet_row, employee_id FROM target_prepared
  UNION ALL SELECT 'email_match', 1, 'right', email, sheet_row, employee_id FROM target_prepared
),
firsts AS (
  SELECT "pivot", rk, side, key_value, min(row_no) AS row_no, arg_min(main_id, row_no) AS main_id
  FROM pivot_keys WHERE key_value NOT IN ('', 'nan') GROUP BY "pivot", rk, side, key_value
),
multi AS (
  SELECT l."pivot" AS matching_source, l.rk, l.key_value, l.main_id AS left_id, r.main_id AS right_id
  FROM firsts l JOIN firsts r ON l."pivot" = r."pivot" AND l.key_value = r.key_value
  WHERE l.side = 'left' AND r.side = 'right'
),
cw AS (
  SELECT left_id, right_id, left_id || '-' || right_id AS id_key, arg_min(matching_source, rk) AS matching_source
  FROM multi GROUP BY left_id, right_id
),
cwf AS (
  SELECT *, count(*) OVER (PARTITION BY left_id) > 1 AS left_ambiguous,
         count(*) OVER (PARTITION BY right_id) > 1 AS right_ambiguous
  FROM cw
),
final AS (SELECT * EXCLUDE (left_ambiguous, right_ambiguous) FROM cwf WHERE NOT left_ambiguous AND NOT right_ambiguous),
wide AS (
  SELECT f.left_id, f.right_id, f.id_key, f.matching_source, l.row_pos AS left_row, r.sheet_row AS right_row,
    l.id AS src_id, r.employee_id AS dest_employee_id,
    l.full_name AS src_full_name, r.full_name AS dest_full_name,
    l.mail_address AS src_mail_address, r.email AS dest_email,
    l.supervisor_id AS src_supervisor_id, r.supervisor_email AS dest_supervisor_email,
    l.card_number AS src_card_number, r.card_no AS dest_card_no,
    l.birth_date AS src_birth_date, r.birthdate AS dest_birthdate,
    l.phone AS src_phone, r.phone_number AS dest_phone_number,
    l.status AS src_status, r.employee_status AS dest_employee_status,
    l.marital_status AS src_marital_status, r.matrimony AS dest_matrimony,
    l.city AS src_city, r.city_of_birth AS dest_city_of_birth,
    l.hire_date AS src_hire_date, r.hire_date AS dest_hire_date,
    l.salary AS src_salary, r.salary AS dest_salary,
    l.mail_address_1 AS src_mail_address_1, r.alt_email AS dest_alt_email,
    l.office AS src_office, r.virtual_field_2 AS dest_virtual_field_2,
    l.virtual_field_1 AS src_virtual_field_1, r.cost_center AS dest_cost_center
  FROM final f JOIN legacy_prepared l ON l.id = f.left_id JOIN target_prepared r ON r.employee_id = f.right_id
),
cells AS (
  SELECT 0 AS pos, 'id' AS field, 'employee_id' AS right_field, left_id, right_id, src_id AS left_value, dest_employee_id AS right_value, src_status AS status FROM wide
  UNION ALL
  SELECT 1 AS pos, 'full_name' AS field, 'full_name' AS right_field, left_id, right_id, src_full_name AS left_value, dest_full_name AS right_value, src_status AS status FROM wide
  UNION ALL
  SELECT 2 AS pos, 'mail_address' AS field, 'email' AS right_field, left_id, right_id, src_mail_address AS left_value, dest_email AS right_value, src_status AS status FROM wide
  UNION ALL
  SELECT 3 AS pos, 'supervisor_id' AS field, 'supervisor_email' AS right_field, left_id, right_id, src_supervisor_id AS left_value, dest_supervisor_email AS right_value, src_status AS status FROM wide
  UNION ALL
  SELECT 4 AS pos, 'card_number' AS field, 'card_no' AS right_field, left_id, right_id, src_card_number AS left_value, dest_card_no AS right_value, src_status AS status FROM wide
  UNION ALL
  SELECT 5 AS pos, 'birth_date' AS field, 'birthdate' AS right_field, left_id, right_id, src_birth_date AS left_value, dest_birthdate AS right_value, src_status AS status FROM wide
  UNION ALL
  SELECT 6 AS pos, 'phone' AS field, 'phone_number' AS right_field, left_id, right_id, src_phone AS left_value, dest_phone_number AS right_value, src_status AS status FROM wide
  UNION ALL
  SELECT 7 AS pos, 'status' AS field, 'employee_status' AS right_field, left_id, right_id, src_status AS left_value, dest_employee_status AS right_value, src_status AS status FROM wide
  UNION ALL
  SELECT 8 AS pos, 'marital_status' AS field, 'matrimony' AS right_field, left_id, right_id, src_marital_status AS left_value, dest_matrimony AS right_value, src_status AS status FROM wide
  UNION ALL
  SELECT 9 AS pos, 'city' AS field, 'city_of_birth' AS right_field, left_id, right_id, src_city AS left_value, dest_city_of_birth AS right_value, src_status AS status FROM wide
  UNION ALL
  SELECT 10 AS pos, 'hire_date' AS field, 'hire_date' AS right_field, left_id, right_id, src_hire_date AS left_value, dest_hire_date AS right_value, src_status AS status FROM wide
  UNION ALL
  SELECT 11 AS pos, 'salary' AS field, 'salary' AS right_field, left_id, right_id, src_salary AS left_value, dest_salary AS right_value, src_status AS status FROM wide
  UNION ALL
  SELECT 12 AS pos, 'mail_address.1' AS field, 'alt_email' AS right_field, left_id, right_id, src_mail_address_1 AS left_value, dest_alt_email AS right_value, src_status AS status FROM wide
  UNION ALL
  SELECT 13 AS pos, 'office' AS field, 'virtual field.2' AS right_field, left_id, right_id, src_office AS left_value, dest_virtual_field_2 AS right_value, src_status AS status FROM wide
  UNION ALL
  SELECT 14 AS pos, 'virtual field.1' AS field, 'cost_center' AS right_field, left_id, right_id, src_virtual_field_1 AS left_value, dest_cost_center AS right_value, src_status AS status FROM wide
),
metrics AS (
  SELECT pos, field, right_field, CAST(count(*) AS BIGINT) AS compared,
    CAST(count(*) FILTER (WHERE left_value = right_value) AS BIGINT) AS matched
  FROM cells GROUP BY pos, field, right_field
),
banded AS (
  SELECT *, CASE WHEN compared = 0 THEN NULL ELSE floor(matched * 1000.0 / compared) / 1000 END AS ratio
  FROM metrics
)
