WITH flat AS (
    SELECT * EXCLUDE (events), unnest(if(len(events) > 0, events, [NULL])) AS event
    FROM (SELECT * EXCLUDE (dps_zone), unnest(dps_zone) AS area FROM app_sessions)
)
SELECT created_date, s.entity_id, platform, brand, events_ga_session_id, fullvisitor_id, visit_id,
    has_transaction, total_transactions, ga_dps_session_id, unnest(sessions),
    event.event_action, event.vendor_code,
    coalesce(tg_name, if(event.vendor_code IS NULL, 'Unknown', 'Non_TG')) AS target_group,
    event.vertical_type, event.event_time, event.transaction_id, event.expedition_type,
    area.city_id, area.city_name, area.id AS zone_id, area.name AS zone_name, area.timezone,
    s.ga_location.lon, s.ga_location.lat, s.country_code
FROM flat s
JOIN experiment_zones z ON z.entity_id = s.entity_id AND z.country_code = s.country_code
    AND z.test_id = sessions.experiment_id AND z.zone_id = area.id
LEFT JOIN target_groups g ON g.entity_id = s.entity_id AND g.test_id = sessions.experiment_id
    AND g.vendor_code = event.vendor_code
WHERE created_date BETWEEN DATE '2022-05-09' AND DATE '2022-06-13'
    AND sessions.variant IN ('Control', 'Variation1', 'Variation2')
    AND sessions.vertical_parent IN ('shop', 'Shop')
    AND ifnull(event.vertical_type IN ('groceries', 'health_and_wellness'), true)
