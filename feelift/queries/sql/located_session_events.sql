WITH nearby AS MATERIALIZED (
    SELECT * FROM (SELECT DISTINCT entity_id, country_code, experiment_id, zone_id, lon, lat FROM tagged_events)
    JOIN zone_polygons USING (entity_id, country_code, zone_id)
    WHERE test_id = experiment_id
)
SELECT DISTINCT * EXCLUDE (lon, lat, country_code), 'POINT(' || lon || ' ' || lat || ')' AS ga_location
FROM tagged_events
SEMI JOIN (SELECT * FROM nearby WHERE shape_contains(zone_shape, lon, lat))
    USING (entity_id, country_code, experiment_id, zone_id, lon, lat)
