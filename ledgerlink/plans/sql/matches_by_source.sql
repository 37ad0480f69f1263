SELECT s.matching_source, CAST(count(f.left_id) AS BIGINT) AS pairs
FROM (VALUES ('employee_id_match'), ('email_match')) s(matching_source)
LEFT JOIN final f ON f.matching_source = s.matching_source GROUP BY s.matching_source
