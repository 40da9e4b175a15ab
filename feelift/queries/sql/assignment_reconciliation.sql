WITH records AS (
    SELECT 'logs' AS system, entity_id, created_date, session, test.id AS experiment_id, test.variant
    FROM (SELECT *, customer.session.id AS session, unnest(customer.experiments) AS test FROM pricing_logs)
    UNION ALL
    SELECT 'sessions', entity_id, created_date, ga_dps_session_id, sessions.experiment_id, sessions.variant
    FROM app_sessions
    UNION ALL
    SELECT 'orders', entity_id, created_date, dps_sessionid, experiment_id, variant FROM session_orders
), variants AS (
    SELECT entity_id, experiment_id, one || '_' || other AS comparison, session, variant,
        bool_or(system = one) AS in_left, bool_or(system = other) AS in_right
    FROM records, (VALUES ('logs', 'sessions'), ('logs', 'orders'), ('sessions', 'orders')) AS pairs(one, other)
    WHERE created_date BETWEEN DATE '2022-05-09' AND DATE '2022-06-13'
        AND session IS NOT NULL AND experiment_id IS NOT NULL AND variant IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT entity_id, experiment_id, comparison, session, bool_or(in_left) AS has_left,
        bool_or(in_right) AS has_right, bool_and(in_left = in_right) AS same
    FROM variants GROUP BY ALL
)
SELECT entity_id, experiment_id, comparison, count(*) FILTER (has_left AND same) AS agreeing,
    count(*) FILTER (has_left AND has_right AND NOT same) AS disagreeing,
    count(*) FILTER (has_left AND NOT has_right) AS left_only,
    count(*) FILTER (has_right AND NOT has_left) AS right_only,
    disagreeing / nullif(agreeing + disagreeing, 0) AS disagreement_rate
FROM compared GROUP BY entity_id, experiment_id, comparison
