SELECT *, half_up_ratio(transactions, shop_menu_sessions) AS cvr3
FROM (
    SELECT entity_id, experiment_id, variant, platform, customer_status,
        count(DISTINCT session_id) FILTER (event_action = 'shop_details.loaded') AS shop_menu_sessions,
        count(DISTINCT session_id) FILTER (event_action = 'transaction') AS transactions,
        count(DISTINCT perseus_client_id) AS users
    FROM (
        SELECT * REPLACE (ifnull(platform, 'none') AS platform, ifnull(customer_status, 'none') AS customer_status)
        FROM treated_events
    )
    GROUP BY entity_id, experiment_id, variant, CUBE (platform, customer_status)
)
