SELECT employee_id, full_name, email, supervisor_email, card_no, birthdate, phone_number, employee_status, matrimony, city_of_birth,
  timezone('UTC', hire_date) AS hire_date, salary, alt_email, '' AS virtual_field_2, cost_center FROM hr_target
