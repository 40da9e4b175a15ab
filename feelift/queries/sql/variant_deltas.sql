SELECT * EXCLUDE (change, base), half_even_ratio(change, 1000000) AS delta_abs,
    half_even_ratio(change, base) AS delta_pct
FROM (
    SELECT entity_id, experiment_id, target_group, v.variant, variable, v.amount AS variant_value,
        c.amount AS control_value, micros(v.amount) - micros(c.amount) AS change, abs(micros(c.amount)) AS base
    FROM overall_measures v
    LEFT JOIN (SELECT * FROM overall_measures WHERE variant = 'Control') c
        USING (entity_id, experiment_id, target_group, variable)
    WHERE v.variant <> 'Control'
)
