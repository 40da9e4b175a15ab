SELECT * EXCLUDE (source_row) FROM traced_order_fact
