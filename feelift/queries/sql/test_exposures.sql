SELECT entity_id, experiment_id, perseus_client_id,
    first(variant ORDER BY created_date, dps_session_timestamp NULLS LAST, variant) AS variant,
    min(created_date) AS first_date, count(DISTINCT events_ga_session_id) AS session_count,
    count(DISTINCT variant) AS variant_count, count(DISTINCT variant) > 1 AS contaminated
FROM session_events
WHERE perseus_client_id IS NOT NULL
GROUP BY ALL
