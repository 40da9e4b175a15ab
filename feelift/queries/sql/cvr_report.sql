SELECT * EXCLUDE (source) FROM report_cells WHERE source = 'cvr'
