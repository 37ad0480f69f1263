SELECT t AS "table", file_name,
  CASE WHEN regexp_matches(regexp_replace(file_name, '\.[^.]*$', ''), '[0-9]{8}$') THEN right(regexp_replace(file_name, '\.[^.]*$', ''), 8) ELSE '' END AS tag
FROM (SELECT DISTINCT 'hr_legacy' AS t, source_file AS file_name FROM hr_legacy
      UNION ALL SELECT DISTINCT 'hr_target', workbook FROM hr_target
      UNION ALL SELECT DISTINCT 'export_lines', file_name FROM export_lines)
