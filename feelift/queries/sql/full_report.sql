SELECT * EXCLUDE (source, place),
    dense_rank() OVER (PARTITION BY entity_id, experiment_id ORDER BY place)::INT AS counter
FROM report_cells JOIN published_variables USING (variable)
