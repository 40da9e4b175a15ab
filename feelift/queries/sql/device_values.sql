-- One value per device and metric: as it is, pulled in to the test's limits, and for each week.
WITH plain AS (
    SELECT * FROM (SELECT * REPLACE (order_count::DOUBLE AS order_count), order_count > 0 AS buyer FROM device_outcomes)
    UNPIVOT (y FOR metric IN (order_count, gmv_local, profit_local, pre_gmv_local))
), limits AS (
    SELECT entity_id, experiment_id, metric, list_sort(list(abs(y)))[greatest(count(*) * 99 // 100, 1)] AS reach
    FROM plain WHERE buyer GROUP BY ALL
)
SELECT 'plain' AS form, 0 AS exposure_week, true AS complete_week, entity_id, experiment_id, variant, metric, y
FROM plain
UNION ALL
SELECT 'winsorized', 0, true, entity_id, experiment_id, variant, metric, if(abs(y) > reach, sign(y) * reach, y)
FROM plain NATURAL LEFT JOIN limits
UNION ALL
SELECT 'weekly', exposure_week, complete_week, entity_id, experiment_id, variant,
    unnest(['order_count', 'profit_local']), unnest([order_count, profit_local])
FROM weekly_outcomes
