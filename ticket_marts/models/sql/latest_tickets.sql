SELECT * FROM raw_tickets
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY load_id DESC, row_seq DESC) = 1
