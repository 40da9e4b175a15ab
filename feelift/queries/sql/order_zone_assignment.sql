WITH places AS (
    SELECT DISTINCT global_entity_id AS entity_id, order_id AS platform_order_code,
        delivery_location.longitude AS lon, delivery_location.latitude AS lat
    FROM warehouse_orders
), nearby AS MATERIALIZED (
    SELECT * FROM places JOIN active_zones USING (entity_id)
    WHERE lon BETWEEN west AND east AND lat BETWEEN south AND north
), hits AS (
    SELECT entity_id, platform_order_code, zone_id FROM nearby WHERE shape_contains(zone_shape, lon, lat)
), tags AS (
    SELECT entity_id, platform_order_code, min(zone_id) AS tagged_zone_id FROM session_orders GROUP BY ALL
)
SELECT entity_id, platform_order_code, count(DISTINCT zone_id) AS zone_count, min(zone_id) AS first_zone_id,
    tagged_zone_id,
    if(tagged_zone_id IS NULL, NULL, count(*) FILTER (zone_id = tagged_zone_id) > 0) AS tag_matches
FROM places NATURAL LEFT JOIN hits NATURAL LEFT JOIN tags
GROUP BY entity_id, platform_order_code, tagged_zone_id
