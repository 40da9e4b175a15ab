SELECT entity_id, experiment_id, target_group, variant, variable,
    dense_rank() OVER (
        PARTITION BY entity_id, experiment_id
        ORDER BY target_group = 'TGx_Non_TG', target_group = 'TS', target_group <> 'Non_TG',
            length(target_group), target_group
    )::INT AS scope_position,
    amount AS kpi_value, delta_abs, delta_pct, p_value
FROM overall_measures NATURAL LEFT JOIN variant_deltas NATURAL LEFT JOIN kpi_pvalues
WHERE source = 'kpi'
