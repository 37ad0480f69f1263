SELECT k.row_pos, k.id, k.supervisor_id,
  CASE WHEN k.supervisor_id IN (SELECT id FROM legacy_duplicates UNION ALL SELECT id FROM legacy_missing) THEN 'set_aside' ELSE 'absent' END AS reason
FROM legacy_kept k WHERE k.supervisor_id <> '' AND k.supervisor_id NOT IN (SELECT id FROM legacy_kept)
