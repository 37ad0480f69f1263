SELECT c.id_key, c.matching_source, l.id AS src_id, r.employee_id AS dest_employee_id, l.full_name AS src_full_name, r.full_name AS dest_full_name, l.mail_address AS src_mail_address, r.email AS dest_email, l.supervisor_id AS src_supervisor_id, r.supervisor_email AS dest_supervisor_email, l.card_number AS src_card_number, r.card_no AS dest_card_no, l.birth_date AS src_birth_date, r.birthdate AS dest_birthdate, l.phone AS src_phone, r.phone_number AS dest_phone_number, l.status AS src_status, r.employee_status AS dest_employee_status, l.marital_status AS src_marital_status, r.matrimony AS dest_matrimony, l.city AS src_city, r.city_of_birth AS dest_city_of_birth, l.hire_date AS src_hire_date, r.hire_date AS dest_hire_date, l.salary AS src_salary, r.salary AS dest_salary, l.mail_address_1 AS src_mail_address_1, r.alt_email AS dest_alt_email, l.office AS src_office, r.virtual_field_2 AS dest_virtual_field_2, l.virtual_field_1 AS src_virtual_field_1, r.cost_center AS dest_cost_center
FROM cwf c JOIN legacy_prepared l ON l.id = c.left_id JOIN target_prepared r ON r.employee_id = c.right_id
WHERE c.left_ambiguous OR c.right_ambiguous
