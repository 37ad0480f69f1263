SELECT row_pos, full_name FROM l2
