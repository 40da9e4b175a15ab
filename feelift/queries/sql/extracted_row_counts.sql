SELECT 'target_groups' AS table_name, count(*) AS row_count FROM target_groups
UNION ALL SELECT 'experiment_zones', count(*) FROM experiment_zones
UNION ALL SELECT 'zone_polygons', count(*) FROM zone_polygons
UNION ALL SELECT 'order_fact', count(*) FROM order_fact
UNION ALL SELECT 'clean_orders', count(*) FROM clean_orders
UNION ALL SELECT 'last_price_seen', count(*) FROM last_price_seen
UNION ALL SELECT 'session_events', count(*) FROM session_events
UNION ALL SELECT 'sessions_with_price', count(*) FROM sessions_with_price
UNION ALL SELECT 'session_event_strings', count(*) FROM session_event_strings
UNION ALL SELECT 'treatment_scope', count(*) FROM treatment_scope
UNION ALL SELECT 'enriched_sessions', count(*) FROM enriched_sessions
UNION ALL SELECT 'cvr3_overall', count(*) FROM cvr3_overall
UNION ALL SELECT 'cvr3_per_day', count(*) FROM cvr3_per_day
UNION ALL SELECT 'cvr2_overall', count(*) FROM cvr2_overall
UNION ALL SELECT 'cvr2_per_day', count(*) FROM cvr2_per_day
UNION ALL SELECT 'cvr_overall', count(*) FROM cvr_overall
UNION ALL SELECT 'cvr_per_day', count(*) FROM cvr_per_day
