SELECT left_id, right_id, id_key, matching_source, left_ambiguous, right_ambiguous FROM cwf
WHERE left_ambiguous OR right_ambiguous
