SELECT row_pos, id, supervisor_id FROM legacy_prepared
