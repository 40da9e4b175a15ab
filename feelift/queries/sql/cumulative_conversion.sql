WITH calendar AS (
    SELECT DISTINCT entity_id, experiment_id, variant, DATE '2022-05-09' + unnest(range(36))::INT AS as_of_date
    FROM treated_events
), counts AS (
    SELECT c.*,
        count(DISTINCT session_id) FILTER (event_action = 'shop_details.loaded') AS shop_menu_sessions,
        count(DISTINCT session_id) FILTER (event_action = 'transaction') AS transactions,
        count(DISTINCT perseus_client_id) AS users
    FROM calendar c
    LEFT JOIN treated_events e ON e.entity_id = c.entity_id AND e.experiment_id = c.experiment_id
        AND e.variant = c.variant AND e.created_date <= c.as_of_date
    GROUP BY ALL
), paired AS (
    SELECT v.*,
        squared_proportion_z(v.transactions, v.shop_menu_sessions, c.transactions, c.shop_menu_sessions)
            AS statistic
    FROM counts v
    LEFT JOIN (SELECT * FROM counts WHERE variant = 'Control') c USING (entity_id, experiment_id, as_of_date)
)
SELECT * EXCLUDE (statistic), half_up_ratio(transactions, shop_menu_sessions) AS cvr3,
    if(variant = 'Control', NULL, round(chi_square_tail(statistic, 1), 4)) AS p_value
FROM paired
