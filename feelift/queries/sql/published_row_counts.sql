SELECT table_name, entity_id, experiment_id, count(entity_id) AS row_count, column_count
FROM (VALUES
    ('target_groups', 7), ('experiment_zones', 5), ('zone_polygons', 9), ('order_fact', 85), ('clean_orders', 85),
    ('last_price_seen', 13), ('session_events', 34), ('sessions_with_price', 36), ('session_event_strings', 7),
    ('treatment_scope', 8), ('enriched_sessions', 40), ('cvr3_overall', 14), ('cvr3_per_day', 15),
    ('cvr2_overall', 12), ('cvr2_per_day', 13), ('cvr_overall', 17), ('cvr_per_day', 18), ('full_report', 67)
) AS widths(table_name, column_count)
LEFT JOIN (
    SELECT 'target_groups' AS table_name, entity_id, test_id AS experiment_id FROM target_groups
    UNION ALL SELECT 'experiment_zones', entity_id, test_id FROM experiment_zones
    UNION ALL SELECT 'zone_polygons', entity_id, test_id FROM zone_polygons
    UNION ALL SELECT 'order_fact', entity_id, experiment_id FROM order_fact
    UNION ALL SELECT 'clean_orders', entity_id, experiment_id FROM clean_orders
    UNION ALL SELECT 'last_price_seen', entity_id, experiment_id FROM last_price_seen
    UNION ALL SELECT 'session_events', entity_id, experiment_id FROM session_events
    UNION ALL SELECT 'sessions_with_price', entity_id, experiment_id FROM sessions_with_price
    UNION ALL SELECT 'session_event_strings', entity_id, experiment_id FROM session_event_strings
    UNION ALL SELECT 'treatment_scope', entity_id, experiment_id FROM treatment_scope
    UNION ALL SELECT 'enriched_sessions', entity_id, experiment_id FROM enriched_sessions
    UNION ALL SELECT 'cvr3_overall', entity_id, experiment_id FROM cvr3_overall
    UNION ALL SELECT 'cvr3_per_day', entity_id, experiment_id FROM cvr3_per_day
    UNION ALL SELECT 'cvr2_overall', entity_id, experiment_id FROM cvr2_overall
    UNION ALL SELECT 'cvr2_per_day', entity_id, experiment_id FROM cvr2_per_day
    UNION ALL SELECT 'cvr_overall', entity_id, experiment_id FROM cvr_overall
    UNION ALL SELECT 'cvr_per_day', entity_id, experiment_id FROM cvr_per_day
    UNION ALL SELECT 'full_report', entity_id, experiment_id FROM full_report WHERE target_group = 'TS'
) USING (table_name)
GROUP BY ALL
