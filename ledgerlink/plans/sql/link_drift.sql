SELECT * FROM (
WITH e AS (SELECT DISTINCT left_id, right_id FROM (SELECT lower(regexp_replace(coalesce(left_id, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS left_id, lower(regexp_replace(coalesce(right_id, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS right_id, matching_source, linked_at, link_id, run_tag
   FROM prior_links) cl WHERE left_id <> '' AND right_id <> ''),
c AS (SELECT left_id, right_id FROM cw),
u AS (SELECT left_id, right_id, max(in_e) AS in_e, max(in_c) AS in_c FROM (
  SELECT left_id, right_id, 1 AS in_e, 0 AS in_c FROM e UNION ALL SELECT left_id, right_id, 0, 1 FROM c) GROUP BY left_id, right_id)
SELECT u.left_id, u.right_id,
  CASE WHEN in_e = 1 AND in_c = 1 THEN 'kept' WHEN in_c = 1 THEN 'new' ELSE 'dropped' END AS status,
  (in_c = 1 AND EXISTS (SELECT 1 FROM e WHERE e.left_id = u.left_id AND e.right_id <> u.right_id))
  OR (in_e = 1 AND EXISTS (SELECT 1 FROM c WHERE c.left_id = u.left_id AND c.right_id <> u.right_id)) AS partner_changed
FROM u
)
