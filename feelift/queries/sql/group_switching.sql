WITH timed AS (
    SELECT *, min(event_time) FILTER (event_action = 'shop_details.loaded') OVER (
        PARTITION BY entity_id, experiment_id, variant, events_ga_session_id
    ) AS first_look
    FROM clean_sessions
    WHERE events_ga_session_id IS NOT NULL AND target_group <> 'Unknown'
), journeys AS (
    SELECT entity_id, experiment_id, variant, events_ga_session_id,
        first(target_group ORDER BY event_time, target_group)
            FILTER (event_action = 'shop_details.loaded') AS first_group,
        ifnull(first(target_group ORDER BY event_time, target_group)
            FILTER (event_action = 'transaction'), 'none') AS bought_group
    FROM timed WHERE event_time >= first_look GROUP BY ALL
)
SELECT *, session_count / sum(session_count) OVER same_start AS share
FROM (SELECT * EXCLUDE (events_ga_session_id), count(*) AS session_count FROM journeys GROUP BY ALL)
WINDOW same_start AS (PARTITION BY entity_id, experiment_id, variant, first_group)
