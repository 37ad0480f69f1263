SELECT row_pos, id, CAST(copies AS BIGINT) AS copies FROM l3
