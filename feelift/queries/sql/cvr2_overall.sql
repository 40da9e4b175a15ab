SELECT *, half_up_ratio(transactions, total_sessions) AS cvr,
    half_up_ratio(transactions, shop_list_sessions) AS cvr2
FROM (
    SELECT entity_id, experiment_id, target_group, variant,
        count(DISTINCT session_id) AS total_sessions,
        count(DISTINCT session_id) FILTER (event_action = 'shop_list.loaded') AS shop_list_sessions,
        count(DISTINCT session_id) FILTER (event_action = 'transaction') AS transactions,
        count(DISTINCT perseus_client_id) AS users,
        count(DISTINCT vendor_code) AS vendor_count,
        count(DISTINCT zone_id) AS zone_count
    FROM events_in_scopes
    WHERE target_group IN ('TS', 'TGx_Non_TG')
    GROUP BY ALL
)
