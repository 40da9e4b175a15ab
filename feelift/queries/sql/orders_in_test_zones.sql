SELECT entity_id, experiment_id, order_id, platform_order_code, created_date, variant, vendor_id, scheme_id,
    zone_id, longitude, latitude
FROM located_orders
