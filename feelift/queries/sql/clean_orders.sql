SELECT o.* FROM order_fact o
LEFT JOIN valid_schemes USING (entity_id, experiment_id, target_group, variant, scheme_id)
WHERE o.target_group = 'Non_TG' OR combination IS NOT NULL
