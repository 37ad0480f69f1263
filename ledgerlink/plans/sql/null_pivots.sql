SELECT "pivot", side, row_no, main_id FROM pivot_keys WHERE key_value IN ('', 'nan')
