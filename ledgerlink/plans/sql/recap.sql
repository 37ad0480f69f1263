SELECT metric, CAST(sum(CASE WHEN side = 'left' THEN v END) AS BIGINT) AS left_count,
  CAST(sum(CASE WHEN side = 'right' THEN v END) AS BIGINT) AS right_count
FROM (
  SELECT 'left' AS side, 'raw_rows' AS metric, (SELECT count(*) FROM hr_legacy) AS v
  UNION ALL SELECT 'right', 'raw_rows', (SELECT count(*) FROM hr_target)
  UNION ALL SELECT 'left', 'distinct_rows', (SELECT count(*) FROM l3)
  UNION ALL SELECT 'right', 'distinct_rows', (SELECT count(*) FROM r3)
  UNION ALL SELECT 'left', 'missing_id_rows', (SELECT count(*) FROM legacy_missing)
  UNION ALL SELECT 'right', 'missing_id_rows', (SELECT count(*) FROM target_missing)
  UNION ALL SELECT 'left', 'duplicate_id_rows', (SELECT count(*) FROM legacy_duplicates)
  UNION ALL SELECT 'right', 'duplicate_id_rows', (SELECT count(*) FROM target_duplicates)
  UNION ALL SELECT 'left', 'remaining_rows', (SELECT count(*) FROM legacy_prepared)
  UNION ALL SELECT 'right', 'remaining_rows', (SELECT count(*) FROM target_prepared)
  UNION ALL SELECT 'left', 'matched_rows', (SELECT count(*) FROM final)
  UNION ALL SELECT 'right', 'matched_rows', (SELECT count(*) FROM final)
  UNION ALL SELECT 'left', 'ambiguous_rows', (SELECT count(DISTINCT left_id) FROM cwf WHERE left_ambiguous OR right_ambiguous)
  UNION ALL SELECT 'right', 'ambiguous_rows', (SELECT count(DISTINCT right_id) FROM cwf WHERE left_ambiguous OR right_ambiguous)
  UNION ALL SELECT 'left', 'unmatched_rows', (SELECT count(*) FROM legacy_prepared WHERE id NOT IN (SELECT left_id FROM cw))
  UNION ALL SELECT 'right', 'unmatched_rows', (SELECT count(*) FROM target_prepared WHERE employee_id NOT IN (SELECT right_id FROM cw))
  UNION ALL SELECT 'left', 'ambiguous_pairs', (SELECT count(*) FROM cwf WHERE left_ambiguous OR right_ambiguous)
  UNION ALL SELECT 'right', 'ambiguous_pairs', (SELECT count(*) FROM cwf WHERE left_ambiguous OR right_ambiguous)
) GROUP BY metric
