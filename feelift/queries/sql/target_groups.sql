SELECT *, 'TG' || dense_rank() OVER test AS tg_name
FROM (
    SELECT entity_id, country_code, test_name, test_id, vendor_group_id, vendor_code
    FROM experiment_setups, unnest(matching_vendor_ids) listed(vendor_code)
    WHERE vendor_code IS NOT NULL
    GROUP BY ALL
)
WINDOW test AS (PARTITION BY entity_id, test_name ORDER BY vendor_group_id)
