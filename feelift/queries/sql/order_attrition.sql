SELECT entity_id, outcome, count(*) AS order_rows, count(DISTINCT order_id) AS order_count
FROM (
    SELECT entity_id, order_id, CASE
        WHEN created_date NOT BETWEEN DATE '2022-05-09' AND DATE '2022-06-13' THEN 'outside_window'
        WHEN (variant IN ('Control', 'Variation1', 'Variation2')) IS NOT TRUE THEN 'other_variant'
        WHEN (vertical_type IN ('groceries', 'health_and_wellness')
            AND vendor_vertical_parent IN ('shop', 'Shop')) IS NOT TRUE THEN 'other_vertical'
        WHEN delivery_status IS DISTINCT FROM 'completed' THEN 'not_completed'
        WHEN entity_id NOT IN (SELECT entity_id FROM active_entities) THEN 'inactive_entity'
        WHEN NOT EXISTS (
            SELECT * FROM zone_polygons z
            WHERE z.entity_id = o.entity_id AND z.country_code = o.country_code
                AND z.test_id = o.experiment_id AND z.zone_id = o.zone_id) THEN 'zone_not_in_test'
        WHEN NOT EXISTS (
            SELECT * FROM warehouse_orders w
            WHERE w.global_entity_id = o.entity_id AND w.order_id = o.platform_order_code
                AND delivery_location.longitude + delivery_location.latitude IS NOT NULL) THEN 'no_location'
        WHEN source_row NOT IN (SELECT source_row FROM located_orders) THEN 'outside_zone'
        WHEN source_row NOT IN (
            SELECT source_row FROM traced_order_fact NATURAL LEFT JOIN valid_schemes
            WHERE target_group = 'Non_TG' OR combination IS NOT NULL) THEN 'invalid_scheme'
        ELSE 'kept' END AS outcome
    FROM numbered_orders o
)
GROUP BY ALL
