SELECT status, field, CAST(count(*) AS BIGINT) AS compared,
  CAST(count(*) FILTER (WHERE left_value = right_value) AS BIGINT) AS matched,
  floor(count(*) FILTER (WHERE left_value = right_value) * 1000.0 / count(*)) / 1000 AS ratio
FROM cells GROUP BY status, field
