SELECT "pivot", side, key_value, row_no, main_id FROM firsts
