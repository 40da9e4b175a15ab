SELECT source, entity_id, experiment_id, target_group, variant, count(*) AS total_rows,
    count(*) - count(scheme_id) AS missing_rows, count(scheme_id) - count(combination) AS wrong_rows,
    (count(*) - count(combination)) / count(*) AS drop_rate
FROM (
    SELECT 'orders' AS source, entity_id, experiment_id, target_group, variant, scheme_id FROM order_fact
    UNION ALL
    SELECT 'sessions', entity_id, experiment_id, target_group, variant, scheme_id FROM sessions_with_price
)
NATURAL LEFT JOIN valid_schemes
WHERE target_group NOT IN ('Non_TG', 'Unknown')
GROUP BY ALL
