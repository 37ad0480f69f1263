SELECT row_pos, id, office, status FROM l1 WHERE office IN ('head office', 'remote') AND status IN ('a', 's')
