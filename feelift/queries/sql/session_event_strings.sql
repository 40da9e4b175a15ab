SELECT created_date, entity_id, experiment_id, target_group, variant, events_ga_session_id,
    string_agg(DISTINCT event_action, ', ' ORDER BY event_action) AS all_events_per_ga_session
FROM clean_sessions
GROUP BY ALL
