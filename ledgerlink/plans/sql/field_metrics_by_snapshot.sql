SELECT t.snapshot, c.field, c.right_field, CAST(count(*) AS BIGINT) AS compared,
  CAST(count(*) FILTER (WHERE c.left_value = c.right_value) AS BIGINT) AS matched,
  floor(count(*) FILTER (WHERE c.left_value = c.right_value) * 1000.0 / count(*)) / 1000 AS ratio
FROM cells c
JOIN wide w ON w.left_id = c.left_id AND w.right_id = c.right_id
JOIN (SELECT row_pos,
        CASE WHEN regexp_matches(regexp_replace(source_file, '\.[^.]*$', ''), '[0-9]{8}$')
             THEN right(regexp_replace(source_file, '\.[^.]*$', ''), 8) ELSE '' END AS snapshot
      FROM hr_legacy) t ON t.row_pos = w.left_row
GROUP BY t.snapshot, c.field, c.right_field
