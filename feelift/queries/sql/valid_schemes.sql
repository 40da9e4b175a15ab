SELECT DISTINCT entity_id, test_id AS experiment_id, tg_name AS target_group, v.variant, v.scheme_id,
    concat_ws(' | ', tg_name, v.variant, v.scheme_id) AS combination
FROM (SELECT *, unnest(variations) AS v FROM experiment_setups)
JOIN target_groups USING (entity_id, test_name, test_id, vendor_group_id)
WHERE v.variant IS NOT NULL AND v.scheme_id IS NOT NULL
