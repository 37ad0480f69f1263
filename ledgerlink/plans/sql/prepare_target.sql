SELECT sheet_row, employee_id, full_name, email, supervisor_email, card_no, birthdate, phone_number, employee_status, matrimony, city_of_birth, hire_date, salary, alt_email, virtual_field_2, cost_center FROM target_prepared
