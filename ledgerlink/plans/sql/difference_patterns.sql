SELECT field, left_value, right_value, CAST(count(*) AS BIGINT) AS pairs FROM cells
WHERE left_value <> right_value GROUP BY field, left_value, right_value
