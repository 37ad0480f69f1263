SELECT m.matching_source AS "pivot", x.field, x.right_field, CAST(count(*) AS BIGINT) AS compared,
  CAST(count(*) FILTER (WHERE x.l = x.r) AS BIGINT) AS matched,
  floor(count(*) FILTER (WHERE x.l = x.r) * 1000.0 / count(*)) / 1000 AS ratio
FROM multi m JOIN legacy_prepared l ON l.id = m.left_id JOIN target_prepared r ON r.employee_id = m.right_id,
LATERAL (VALUES ('id', 'employee_id', l.id, r.employee_id), ('full_name', 'full_name', l.full_name, r.full_name), ('mail_address', 'email', l.mail_address, r.email), ('supervisor_id', 'supervisor_email', l.supervisor_id, r.supervisor_email), ('card_number', 'card_no', l.card_number, r.card_no), ('birth_date', 'birthdate', l.birth_date, r.birthdate), ('phone', 'phone_number', l.phone, r.phone_number), ('status', 'employee_status', l.status, r.employee_status), ('marital_status', 'matrimony', l.marital_status, r.matrimony), ('city', 'city_of_birth', l.city, r.city_of_birth), ('hire_date', 'hire_date', l.hire_date, r.hire_date), ('salary', 'salary', l.salary, r.salary), ('mail_address.1', 'alt_email', l.mail_address_1, r.alt_email), ('office', 'virtual field.2', l.office, r.virtual_field_2), ('virtual field.1', 'cost_center', l.virtual_field_1, r.cost_center)) x(field, right_field, l, r)
GROUP BY m.matching_source, x.field, x.right_field
