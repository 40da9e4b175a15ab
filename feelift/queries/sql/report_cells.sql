SELECT source, entity_id, experiment_id, variable, target_group,
    max(amount) FILTER (variant = 'Control') AS control,
    max(amount) FILTER (variant = 'Variation1') AS var1,
    max(delta_pct) FILTER (variant = 'Variation1') AS delta_pct_v1_c,
    max(delta_abs) FILTER (variant = 'Variation1') AS delta_abs_v1_c,
    max(p_value) FILTER (variant = 'Variation1') AS p_val_v1_c,
    max(amount) FILTER (variant = 'Variation2') AS var2,
    max(delta_pct) FILTER (variant = 'Variation2') AS delta_pct_v2_c,
    max(delta_abs) FILTER (variant = 'Variation2') AS delta_abs_v2_c,
    max(p_value) FILTER (variant = 'Variation2') AS p_val_v2_c
FROM (
    SELECT DISTINCT source, entity_id, experiment_id, variable,
        unnest(['Non_TG', 'TG1', 'TG2', 'TG3', 'TG4', 'TS', 'TGx_Non_TG']) AS target_group
    FROM overall_measures
)
NATURAL LEFT JOIN overall_measures NATURAL LEFT JOIN variant_deltas NATURAL LEFT JOIN all_pvalues
GROUP BY ALL
