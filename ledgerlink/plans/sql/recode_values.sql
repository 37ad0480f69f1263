SELECT l1.row_pos, coalesce(rs.dest, l1.status) AS status, coalesce(rm.dest, l1.marital_status) AS marital_status
FROM l1 LEFT JOIN rules rs ON rs.side = 'left' AND rs.field = 'status' AND rs.src = l1.status
LEFT JOIN rules rm ON rm.side = 'left' AND rm.field = 'marital_status' AND rm.src = l1.marital_status
