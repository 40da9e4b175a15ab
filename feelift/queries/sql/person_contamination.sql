SELECT *, persons / sum(persons) OVER (PARTITION BY entity_id, experiment_id) AS person_share
FROM (
    SELECT entity_id, experiment_id, variants_seen, count(*) AS persons, sum(devices)::BIGINT AS devices
    FROM (
        SELECT entity_id, experiment_id, person_id, count(DISTINCT perseus_client_id) AS devices,
            string_agg(DISTINCT variant, ', ' ORDER BY variant) AS variants_seen
        FROM session_events JOIN identity_stitching USING (entity_id, perseus_client_id)
        GROUP BY ALL
    )
    GROUP BY ALL
)
