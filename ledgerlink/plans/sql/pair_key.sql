SELECT left_id, right_id, id_key, count(*) OVER (PARTITION BY id_key) > 1 AS collides FROM cw
