SELECT matching_source, key_value, left_id, right_id FROM multi
