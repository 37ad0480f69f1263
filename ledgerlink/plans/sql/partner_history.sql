SELECT * FROM (
WITH e AS (SELECT left_id, right_id, run_tag FROM (SELECT lower(regexp_replace(coalesce(left_id, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS left_id, lower(regexp_replace(coalesce(right_id, ''), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')) AS right_id, run_tag
   FROM prior_links) cl WHERE left_id <> '' AND right_id <> ''),
eg AS (SELECT left_id, right_id, count(DISTINCT run_tag) AS earlier_runs, min(run_tag) AS first_run_tag, max(run_tag) AS last_run_tag
       FROM e GROUP BY left_id, right_id),
c AS (SELECT DISTINCT left_id, right_id FROM cw),
u AS (SELECT coalesce(eg.left_id, c.left_id) AS left_id, coalesce(eg.right_id, c.right_id) AS right_id,
        CAST(coalesce(eg.earlier_runs, 0) AS BIGINT) AS earlier_runs, eg.first_run_tag, eg.last_run_tag,
        c.left_id IS NOT NULL AS in_current_run
      FROM eg FULL OUTER JOIN c ON eg.left_id = c.left_id AND eg.right_id = c.right_id)
SELECT left_id, right_id, earlier_runs, first_run_tag, last_run_tag, in_current_run,
  CAST(count(*) OVER (PARTITION BY left_id) AS BIGINT) AS partners
FROM u
)
