WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY entity_id, experiment_id) AS family_size,
        row_number() OVER (PARTITION BY entity_id, experiment_id ORDER BY p_value) AS place
    FROM all_pvalues WHERE p_value IS NOT NULL
)
SELECT * EXCLUDE (place), least(1, min(p_value * family_size / place) OVER later) AS q_value
FROM ranked
WINDOW later AS (PARTITION BY entity_id, experiment_id ORDER BY place DESC)
