SELECT cw.id_key, cw.left_id, cw.right_id, cw.matching_source, s.pairs_sharing
FROM cw JOIN (SELECT id_key, CAST(count(*) AS BIGINT) AS pairs_sharing FROM cw GROUP BY id_key HAVING count(*) > 1) s
  ON s.id_key = cw.id_key
