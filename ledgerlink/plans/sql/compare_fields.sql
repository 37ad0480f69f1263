SELECT left_id, right_id, src_id = dest_employee_id AS id_same, src_full_name = dest_full_name AS full_name_same, src_mail_address = dest_email AS mail_address_same, src_supervisor_id = dest_supervisor_email AS supervisor_id_same, src_card_number = dest_card_no AS card_number_same, src_birth_date = dest_birthdate AS birth_date_same, src_phone = dest_phone_number AS phone_same, src_status = dest_employee_status AS status_same, src_marital_status = dest_matrimony AS marital_status_same, src_city = dest_city_of_birth AS city_same, src_hire_date = dest_hire_date AS hire_date_same, src_salary = dest_salary AS salary_same, src_mail_address_1 = dest_alt_email AS mail_address_1_same, src_office = dest_virtual_field_2 AS office_same, src_virtual_field_1 = dest_cost_center AS virtual_field_1_same FROM wide
