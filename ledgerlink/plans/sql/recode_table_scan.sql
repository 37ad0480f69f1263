SELECT side, field, src, dest FROM rules
