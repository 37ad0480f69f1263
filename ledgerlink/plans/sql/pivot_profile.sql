SELECT k."pivot", k.side, CAST(count(*) AS BIGINT) AS initial_rows,
  CAST(count(*) FILTER (WHERE key_value IN ('', 'nan')) AS BIGINT) AS null_keys,
  CAST(count(*) FILTER (WHERE key_value NOT IN ('', 'nan')) - count(DISTINCT key_value) FILTER (WHERE key_value NOT IN ('', 'nan')) AS BIGINT) AS duplicate_rows,
  CAST(count(DISTINCT key_value) FILTER (WHERE key_value NOT IN ('', 'nan')) AS BIGINT) AS distinct_keys,
  CAST((SELECT count(*) FROM multi m WHERE m.matching_source = k."pivot") AS BIGINT) AS matches
FROM pivot_keys k GROUP BY k."pivot", k.side
