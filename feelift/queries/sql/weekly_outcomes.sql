WITH weeks AS (
    SELECT *, unnest(range((DATE '2022-06-13' - first_date) // 7 + 1)) AS exposure_week FROM test_exposures
), single_orders AS (
    SELECT entity_id, experiment_id, perseus_client_id, order_id, created_date,
        floor((created_date - first_date) / 7) AS exposure_week, max(micros(gross_profit_local)) AS profit
    FROM clean_orders JOIN test_exposures USING (entity_id, experiment_id, perseus_client_id)
    GROUP BY ALL
)
SELECT entity_id, experiment_id, variant, perseus_client_id, exposure_week,
    first_date + (7 * exposure_week + 6)::INT <= DATE '2022-06-13' AS complete_week, count(order_id) AS order_count,
    ifnull(sum(profit), 0) / 1e6 AS profit_local
FROM weeks NATURAL LEFT JOIN single_orders
GROUP BY ALL
