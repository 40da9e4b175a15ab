SELECT z.*, t.test_name, t.test_id
FROM active_zones z JOIN experiment_zones t USING (entity_id, country_code, zone_id)
