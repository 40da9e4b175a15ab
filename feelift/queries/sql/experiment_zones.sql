SELECT entity_id, country_code, test_name, test_id, zone_id
FROM experiment_setups, unnest(zone_ids) listed(zone_id)
WHERE zone_id IS NOT NULL
GROUP BY ALL
