SELECT 'kpi' AS source, * FROM (
    SELECT entity_id, experiment_id, target_group, variant, COLUMNS('^(tot|avg|corr)_')::DOUBLE FROM kpi_overall
) UNPIVOT INCLUDE NULLS (amount FOR variable IN (COLUMNS('^(tot|avg|corr)_')))
UNION ALL
SELECT 'cvr', * REPLACE (replace(variable, 'cvr', 'CVR') AS variable) FROM (
    SELECT entity_id, experiment_id, target_group, variant, COLUMNS('s$|_count$|cvr')::DOUBLE FROM cvr_overall
) UNPIVOT INCLUDE NULLS (amount FOR variable IN (COLUMNS('s$|_count$|cvr')))
