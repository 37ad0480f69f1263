SELECT 'left' AS side, row_pos AS row_no, 'card_number' AS field, card_number AS value FROM l2
UNION ALL SELECT 'right', sheet_row, 'phone_number', phone_number FROM r1
