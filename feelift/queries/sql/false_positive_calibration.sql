WITH halves AS (
    SELECT entity_id, experiment_id, target_group, split,
        get_bit(unhex(sha256(perseus_client_id))::BIT, split::INT) AS side,
        count(DISTINCT session_id) FILTER (at_vendor) AS total_sessions,
        count(DISTINCT session_id) FILTER (event_action = 'shop_list.loaded') AS shop_list_sessions,
        count(DISTINCT session_id) FILTER (at_vendor AND event_action = 'shop_details.loaded') AS shop_menu_sessions,
        count(DISTINCT session_id) FILTER (at_vendor AND event_action = 'checkout.loaded') AS checkout_sessions,
        count(DISTINCT session_id) FILTER (at_vendor AND contains(all_events_per_ga_session, 'checkout')
            AND contains(all_events_per_ga_session, 'transaction')) AS checkout_transaction_sessions,
        count(DISTINCT session_id) FILTER (at_vendor AND event_action = 'transaction') AS transactions
    FROM (SELECT *, unnest(range(256)) AS split FROM events_in_scopes WHERE variant = 'Control')
    WHERE perseus_client_id IS NOT NULL
    GROUP BY ALL
    HAVING bool_or(at_vendor)
), rates AS (
    SELECT entity_id, experiment_id, target_group, split, side, unnest(['CVR', 'CVR2', 'CVR3', 'mCVR4']) AS variable,
        unnest([transactions, transactions, transactions, checkout_transaction_sessions]) AS x,
        unnest([total_sessions, shop_list_sessions, shop_menu_sessions, checkout_sessions]) AS n
    FROM halves
), tested AS (
    SELECT entity_id, experiment_id, target_group, variable,
        CASE WHEN variable IN ('CVR3', 'mCVR4') OR target_group IN ('TS', 'TGx_Non_TG')
            THEN squared_proportion_z(v.x, v.n, c.x, c.n) END AS squared_z
    FROM (SELECT * FROM rates WHERE side = 1) v
    FULL JOIN (SELECT * FROM rates WHERE side = 0) c USING (entity_id, experiment_id, target_group, variable, split)
)
SELECT entity_id, experiment_id, target_group, variable, count(squared_z) AS tested_splits,
    count(*) FILTER (sqrt(squared_z) > 1.96) AS significant_splits,
    avg((sqrt(squared_z) > 1.96)::INT) AS false_positive_rate, avg(squared_z) AS variance_inflation
FROM tested
GROUP BY ALL
