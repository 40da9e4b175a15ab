SELECT row_number() OVER () AS source_row, * FROM session_orders
