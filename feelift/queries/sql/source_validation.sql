WITH distinct_rows(table_name, parts, dated, copies) AS (
    SELECT 'pricing_logs', [entity_id, customer.session.id], created_date, copies
    FROM (SELECT *, count(*) AS copies FROM pricing_logs GROUP BY ALL)
    UNION ALL
    SELECT 'app_sessions', [entity_id, events_ga_session_id], created_date, copies
    FROM (SELECT *, count(*) AS copies FROM app_sessions GROUP BY ALL)
    UNION ALL
    SELECT 'session_orders', [entity_id, order_id::VARCHAR], created_date, copies
    FROM (SELECT *, count(*) AS copies FROM session_orders GROUP BY ALL)
    UNION ALL
    SELECT 'warehouse_orders', [global_entity_id, order_id], NULL, copies
    FROM (SELECT *, count(*) AS copies FROM warehouse_orders GROUP BY ALL)
    UNION ALL
    SELECT 'order_details', [global_entity_id, code], created_date_utc, copies
    FROM (SELECT *, count(*) AS copies FROM order_details GROUP BY ALL)
    UNION ALL
    SELECT 'order_subscriptions', [uuid], created_date_utc, copies
    FROM (SELECT *, count(*) AS copies FROM order_subscriptions GROUP BY ALL)
    UNION ALL
    SELECT 'logistics_orders', [entity.id, order_id::VARCHAR], created_date, copies
    FROM (SELECT *, count(*) AS copies FROM logistics_orders GROUP BY ALL)
    UNION ALL
    SELECT 'delivery_timings', [entity_id, order_id::VARCHAR], created_date, copies
    FROM (SELECT *, count(*) AS copies FROM delivery_timings GROUP BY ALL)
), sources AS (
    SELECT unnest([
        'pricing_logs', 'app_sessions', 'session_orders', 'warehouse_orders', 'order_details',
        'order_subscriptions', 'logistics_orders', 'delivery_timings'
    ]) AS table_name
)
SELECT table_name, ifnull(sum(copies), 0)::BIGINT AS row_count, row_count - count(copies) AS repeated_rows,
    ifnull(sum(copies) FILTER (list_count(parts) < len(parts)), 0)::BIGINT AS null_key_rows,
    count(DISTINCT parts) FILTER (list_count(parts) = len(parts)) AS distinct_keys,
    CASE WHEN table_name <> 'warehouse_orders'
        THEN ifnull(sum(copies) FILTER (dated BETWEEN DATE '2022-05-09' AND DATE '2022-06-13'), 0)
    END::BIGINT AS rows_in_window,
    min(dated) AS first_date, max(dated) AS last_date
FROM sources LEFT JOIN distinct_rows USING (table_name)
GROUP BY table_name
