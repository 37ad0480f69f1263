SELECT sheet_row, phone_number, substr(phone_number, 1, 3) AS area_code,
  CASE WHEN contains(email, '@') THEN regexp_extract(email, '[^@]*$') ELSE '' END AS email_domain FROM r1
