SELECT entity_id, experiment_id, variant, metric, n + n_control AS devices, six_places(base) AS mean_control,
    six_places(change) AS detectable_change, six_places(lift) AS detectable_lift,
    ceil((n + n_control) * (lift / 0.02) ** 2)::BIGINT AS devices_needed
FROM (SELECT *, 2.8016 * noise AS change, change / nullif(abs(base), 0) AS lift FROM device_comparisons)
WHERE form = 'plain' AND metric <> 'pre_gmv_local'
