SELECT *, count(*) AS matches FROM (
    SELECT 'zone_polygon' AS check_name, entity_id, test_id AS experiment_id, zone_id::VARCHAR AS key_value
    FROM zone_polygons
    UNION ALL SELECT 'vendor_group', entity_id, test_id, vendor_code FROM target_groups
    UNION ALL SELECT 'order_cost', entity_id, NULL, order_id::VARCHAR FROM delivery_costs
    UNION ALL SELECT 'session_order', entity_id, NULL, order_id::VARCHAR FROM session_orders
    UNION ALL SELECT 'warehouse_order', global_entity_id, NULL, order_id FROM warehouse_orders
)
GROUP BY ALL HAVING count(*) > 1
