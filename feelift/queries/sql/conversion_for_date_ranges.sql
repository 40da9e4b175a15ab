SELECT *, half_up_ratio(transactions, shop_menu_sessions) AS cvr3,
    half_up_ratio(checkout_transaction_sessions, checkout_sessions) AS mcvr4
FROM (
    SELECT start_date, end_date, entity_id, experiment_id, target_group, variant,
        count(DISTINCT session_id) AS total_sessions,
        count(DISTINCT session_id) FILTER (event_action = 'shop_details.loaded') AS shop_menu_sessions,
        count(DISTINCT session_id) FILTER (event_action = 'checkout.loaded') AS checkout_sessions,
        count(DISTINCT session_id) FILTER (contains(all_events_per_ga_session, 'checkout')
            AND contains(all_events_per_ga_session, 'transaction')) AS checkout_transaction_sessions,
        count(DISTINCT session_id) FILTER (event_action = 'transaction') AS transactions,
        count(DISTINCT perseus_client_id) AS users,
        count(DISTINCT vendor_code) AS vendor_count,
        count(DISTINCT zone_id) AS zone_count
    FROM events_in_scopes
    JOIN (
        SELECT DATE '2022-05-09' + 7 * first_week::INT AS start_date,
            least(DATE '2022-05-15' + 7 * last_week::INT, DATE '2022-06-13') AS end_date
        FROM range(6) firsts(first_week) JOIN range(6) lasts(last_week) ON first_week <= last_week
    ) ON created_date BETWEEN start_date AND end_date
    WHERE at_vendor
    GROUP BY ALL
)
