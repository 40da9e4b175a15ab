SELECT table_name, source_date, count(*) AS row_count
FROM (
    SELECT 'pricing_logs' AS table_name, created_date AS source_date FROM pricing_logs
    UNION ALL SELECT 'app_sessions', created_date FROM app_sessions
    UNION ALL SELECT 'session_orders', created_date FROM session_orders
    UNION ALL SELECT 'order_details', created_date_utc FROM order_details
    UNION ALL SELECT 'order_subscriptions', created_date_utc FROM order_subscriptions
    UNION ALL SELECT 'logistics_orders', created_date FROM logistics_orders
    UNION ALL SELECT 'delivery_timings', created_date FROM delivery_timings
    UNION ALL SELECT 'warehouse_orders', (
        SELECT min(created_date) FROM session_orders
        WHERE entity_id = w.global_entity_id AND platform_order_code = w.order_id
    ) FROM warehouse_orders w
)
GROUP BY ALL
