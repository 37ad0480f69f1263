SELECT key_value, left_id, right_id, matching_source FROM multi WHERE matching_source = 'email_match'
