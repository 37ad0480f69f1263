SELECT left_id, right_id, id_key, matching_source FROM cw
