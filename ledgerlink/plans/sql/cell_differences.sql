SELECT left_id, right_id, field, right_field, left_value, right_value FROM cells WHERE left_value <> right_value
