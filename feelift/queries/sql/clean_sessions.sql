SELECT e.* FROM sessions_with_price e
LEFT JOIN valid_schemes USING (entity_id, experiment_id, target_group, variant, scheme_id)
WHERE e.target_group IN ('Non_TG', 'Unknown') OR combination IS NOT NULL
