WITH calls AS (
    SELECT * REPLACE (lower(country_code) AS country_code), customer.location.lon, customer.location.lat
    FROM pricing_logs
    WHERE created_date BETWEEN DATE '2022-05-09' AND DATE '2022-06-13' AND customer.session.id IS NOT NULL
), nearby AS MATERIALIZED (
    SELECT * FROM (SELECT DISTINCT entity_id, country_code, lon, lat FROM calls)
    JOIN test_zone_shapes USING (entity_id, country_code)
    WHERE lon BETWEEN west AND east AND lat BETWEEN south AND north
), places AS (
    SELECT entity_id, country_code, lon, lat, test_id AS experiment_id
    FROM nearby WHERE shape_contains(zone_shape, lon, lat)
), flat AS (
    SELECT entity_id, test.id AS experiment_id, customer.session.id AS dps_session_id,
        vendor.id AS vendor_code, created_date, endpoint, customer.user_id AS perseus_id, test.variant,
        vendor.meta_data.vendor_price_scheme_type, vendor.meta_data.scheme_id, vendor.vertical_parent,
        customer.session.timestamp AS session_timestamp, created_at,
        country_code, lon, lat
    FROM (SELECT *, unnest(vendors) AS vendor FROM (SELECT *, unnest(customer.experiments) AS test FROM calls))
)
SELECT DISTINCT flat.* EXCLUDE (country_code, lon, lat)
FROM flat
JOIN places USING (entity_id, country_code, lon, lat, experiment_id)
JOIN vendor_directory USING (entity_id, vendor_code)
WHERE variant IN ('Control', 'Variation1', 'Variation2')
    AND vertical_parent IN ('shop', 'Shop')
    AND vertical_type IN ('groceries', 'health_and_wellness')
