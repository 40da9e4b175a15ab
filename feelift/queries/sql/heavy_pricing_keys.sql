SELECT *, sum(occurrences) OVER (PARTITION BY kind)::BIGINT AS kind_total
FROM (
    SELECT *, count(*) AS occurrences FROM (
        SELECT 'device' AS kind, entity_id, customer.user_id AS key_value FROM pricing_logs
        UNION ALL SELECT 'session', entity_id, customer.session.id FROM pricing_logs
        UNION ALL SELECT 'vendor', entity_id, unnest(vendors).id FROM pricing_logs
    )
    WHERE key_value IS NOT NULL GROUP BY ALL
)
QUALIFY occurrences * 100 >= kind_total
