WITH tags AS (
    SELECT *, count(*) OVER (PARTITION BY entity_id, zone_id) AS sessions
    FROM (
        SELECT DISTINCT entity_id, events_ga_session_id, unnest(dps_zone).id AS zone_id
        FROM app_sessions WHERE events_ga_session_id IS NOT NULL
    )
)
SELECT *, shared_sessions / (sessions_a + sessions_b - shared_sessions) AS overlap
FROM (
    SELECT entity_id, a.zone_id AS zone_a, b.zone_id AS zone_b, count(*) AS shared_sessions,
        a.sessions AS sessions_a, b.sessions AS sessions_b
    FROM tags a JOIN tags b USING (entity_id, events_ga_session_id)
    WHERE a.zone_id < b.zone_id
    GROUP BY ALL
)
