SELECT row_pos, id, full_name, mail_address, supervisor_id, card_number, birth_date, phone, gender, status, marital_status, city, hire_date, salary, mail_address_1, office, virtual_field_1 FROM legacy_prepared
