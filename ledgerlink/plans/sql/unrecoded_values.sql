SELECT 'left' AS side, 'status' AS field, status AS value, CAST(count(*) AS BIGINT) AS rows FROM l3
WHERE status NOT IN (SELECT src FROM rules WHERE side = 'left' AND field = 'status') GROUP BY status
UNION ALL SELECT 'left', 'marital_status', marital_status, CAST(count(*) AS BIGINT) FROM l3
WHERE marital_status NOT IN (SELECT src FROM rules WHERE side = 'left' AND field = 'marital_status') GROUP BY marital_status
UNION ALL SELECT 'right', 'matrimony', matrimony, CAST(count(*) AS BIGINT) FROM r3
WHERE matrimony NOT IN (SELECT src FROM rules WHERE side = 'right' AND field = 'matrimony') GROUP BY matrimony
