SELECT left_id, right_id, id_key, matching_source, left_row, right_row FROM wide
