SELECT * FROM (
WITH amb_l AS (SELECT DISTINCT left_id AS id FROM cwf WHERE left_ambiguous OR right_ambiguous),
amb_r AS (SELECT DISTINCT right_id AS id FROM cwf WHERE left_ambiguous OR right_ambiguous),
d AS (
  SELECT 'left' AS side, 'missing_id' AS status FROM legacy_missing
  UNION ALL SELECT 'left', 'duplicate_id' FROM legacy_duplicates
  UNION ALL SELECT 'left', CASE WHEN id IN (SELECT left_id FROM final) THEN 'matched'
                                WHEN id IN (SELECT id FROM amb_l) THEN 'ambiguous' ELSE 'unmatched' END FROM legacy_prepared
  UNION ALL SELECT 'right', 'missing_id' FROM target_missing
  UNION ALL SELECT 'right', 'duplicate_id' FROM target_duplicates
  UNION ALL SELECT 'right', CASE WHEN employee_id IN (SELECT right_id FROM final) THEN 'matched'
                                 WHEN employee_id IN (SELECT id FROM amb_r) THEN 'ambiguous' ELSE 'unmatched' END FROM target_prepared
)
SELECT s.side, s.status, CAST(count(d.status) AS BIGINT) AS rows
FROM (SELECT * FROM (VALUES ('left'), ('right')) a(side),
      (VALUES ('missing_id'), ('duplicate_id'), ('matched'), ('ambiguous'), ('unmatched')) b(status)) s
LEFT JOIN d ON d.side = s.side AND d.status = s.status GROUP BY s.side, s.status
)
