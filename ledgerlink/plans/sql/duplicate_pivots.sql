SELECT "pivot", side, row_no, main_id, key_value, CAST(key_rows AS BIGINT) AS key_rows FROM (
  SELECT *, count(*) OVER (PARTITION BY "pivot", side, key_value) AS key_rows
  FROM pivot_keys WHERE key_value NOT IN ('', 'nan')) WHERE key_rows > 1
