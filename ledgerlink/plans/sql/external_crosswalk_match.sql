SELECT * FROM (
WITH links AS (
  SELECT left_id, right_id, arg_min(matching_source, (linked_at, link_id)) AS matching_source
  FROM (SELECT lower(regexp_replace(coalesce(left_id, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS left_id, lower(regexp_replace(coalesce(right_id, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS right_id, matching_source, linked_at, link_id, run_tag
   FROM prior_links) cl WHERE left_id <> '' AND right_id <> '' GROUP BY left_id, right_id),
kept AS (SELECT * FROM links WHERE left_id IN (SELECT id FROM legacy_prepared) AND right_id IN (SELECT employee_id FROM target_prepared)),
flag AS (SELECT *, count(*) OVER (PARTITION BY left_id) AS nl, count(*) OVER (PARTITION BY right_id) AS nr FROM kept)
SELECT left_id, right_id, left_id || '-' || right_id AS id_key, matching_source FROM flag WHERE nl = 1 AND nr = 1
)
