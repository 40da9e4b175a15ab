SELECT entity_id, experiment_id, target_group, variant, variable, p_value FROM kpi_pvalues
UNION ALL
SELECT entity_id, experiment_id, target_group, variant, variable, p_value FROM cvr_pvalues
