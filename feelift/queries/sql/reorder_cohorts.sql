WITH weekly AS (
    SELECT entity_id, experiment_id, first(variant) OVER history AS variant,
        date_trunc('week', first(created_date) OVER history)::DATE AS cohort_week,
        ((date_trunc('week', created_date)::DATE - cohort_week) // 7)::INT AS week_offset,
        perseus_client_id AS device
    FROM clean_orders WHERE perseus_client_id IS NOT NULL
    WINDOW history AS (
        PARTITION BY entity_id, experiment_id, perseus_client_id ORDER BY order_placed_at, created_date, variant
    )
)
SELECT entity_id, experiment_id, variant, cohort_week, week_offset, cohort_devices, active_devices,
    active_devices / cohort_devices AS retention
FROM (SELECT * EXCLUDE (device), count(DISTINCT device) AS active_devices FROM weekly GROUP BY ALL)
NATURAL JOIN (
    SELECT * EXCLUDE (device, week_offset), count(DISTINCT device) AS cohort_devices FROM weekly GROUP BY ALL
)
