SELECT CAST(row_pos AS VARCHAR) AS row_pos, * EXCLUDE (row_pos) FROM legacy_prepared
