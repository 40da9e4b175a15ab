WITH RECURSIVE links AS (
    SELECT DISTINCT entity_id, sessions.perseus_client_id AS device, fullvisitor_id AS cookie
    FROM app_sessions WHERE sessions.perseus_client_id IS NOT NULL
), neighbours AS (
    SELECT DISTINCT entity_id, a.device, b.device AS other FROM links a JOIN links b USING (entity_id, cookie)
), reached(entity_id, origin, device) AS (
    SELECT entity_id, device, device FROM links
    UNION
    SELECT entity_id, origin, other FROM reached JOIN neighbours USING (entity_id, device)
)
SELECT entity_id, origin AS perseus_client_id, min(device) AS person_id,
    count(DISTINCT device) AS device_count, count(DISTINCT cookie) AS cookie_count
FROM reached JOIN links USING (entity_id, device)
GROUP BY ALL
