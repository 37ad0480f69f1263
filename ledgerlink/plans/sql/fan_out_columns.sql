SELECT row_pos, mail_address, mail_address AS mail_address_1 FROM hr_legacy
