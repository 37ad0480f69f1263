SELECT id, CAST(count(DISTINCT mail_address) AS BIGINT) AS mail_values FROM l4 WHERE id <> ''
GROUP BY id HAVING count(DISTINCT mail_address) > 1
