SELECT * FROM (
    SELECT region, platform.entity_id, country_iso, country_name FROM entities, unnest(platforms) a(platform)
)
WHERE entity_id IN (SELECT entity_id FROM session_orders)
    AND NOT starts_with(entity_id, 'ODR')
    AND NOT (starts_with(entity_id, 'DN') AND length(entity_id) > 2)
    AND entity_id NOT IN ('FP_DE', 'FP_JP', 'TB_SA', 'HS_BH')
