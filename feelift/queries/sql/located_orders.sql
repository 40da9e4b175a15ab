SELECT * EXCLUDE (zone_shape) FROM (
    SELECT o.*, w AS finance, e.region AS entity_region, z.zone_shape, w.delivery_location.longitude,
        w.delivery_location.latitude
    FROM numbered_orders o
    JOIN active_entities e USING (entity_id)
    JOIN warehouse_orders w ON w.global_entity_id = o.entity_id AND w.order_id = o.platform_order_code
    JOIN zone_polygons z ON z.entity_id = o.entity_id AND z.country_code = o.country_code
        AND z.zone_id = o.zone_id AND z.test_id = o.experiment_id
)
WHERE created_date BETWEEN DATE '2022-05-09' AND DATE '2022-06-13'
    AND variant IN ('Control', 'Variation1', 'Variation2')
    AND vertical_type IN ('groceries', 'health_and_wellness')
    AND vendor_vertical_parent IN ('shop', 'Shop')
    AND delivery_status = 'completed'
    AND shape_contains(zone_shape, longitude, latitude)
