SELECT CAST(sheet_row AS VARCHAR) AS sheet_row, coalesce(workbook, '') AS workbook, coalesce(employee_id, '') AS employee_id, coalesce(full_name, '') AS full_name, coalesce(email, '') AS email, coalesce(alt_email, '') AS alt_email, coalesce(supervisor_email, '') AS supervisor_email, coalesce(card_no, '') AS card_no, coalesce(birthdate, '') AS birthdate, coalesce(phone_number, '') AS phone_number, coalesce(employee_status, '') AS employee_status, coalesce(matrimony, '') AS matrimony, coalesce(city_of_birth, '') AS city_of_birth, coalesce(cost_center, '') AS cost_center,
  coalesce(strftime(timezone('UTC', hire_date), '%Y/%m/%d'), '') AS hire_date,
  coalesce(CAST(CAST(salary AS DECIMAL(18,2)) AS VARCHAR), '') AS salary,
  coalesce(strftime(timezone('UTC', loaded_at), '%Y/%m/%d'), '') AS loaded_at
FROM hr_target
