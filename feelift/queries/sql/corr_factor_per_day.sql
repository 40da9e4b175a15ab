SELECT created_date, entity_id, experiment_id, target_group, variant, users AS users_variant, users_control,
    users_control / nullif(users, 0) - 1 AS corr_factor
FROM cvr_per_day
NATURAL LEFT JOIN (
    SELECT created_date, entity_id, experiment_id, target_group, users AS users_control
    FROM cvr_per_day WHERE variant = 'Control'
)
