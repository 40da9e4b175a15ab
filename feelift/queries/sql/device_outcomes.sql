WITH during AS (
    SELECT entity_id, experiment_id, perseus_client_id, count(*) AS orders, sum(gmv) AS gmv, sum(profit) AS profit
    FROM (
        SELECT entity_id, experiment_id, perseus_client_id, order_id, max(micros(gmv_local)) AS gmv,
            max(micros(gross_profit_local)) AS profit
        FROM clean_orders GROUP BY ALL
    )
    GROUP BY ALL
), earlier AS (
    SELECT entity_id, perseus_client_id, sum(gmv) AS earlier_gmv
    FROM (
        SELECT entity_id, perseus_client_id, order_id, max(micros(gmv_local)) AS gmv
        FROM session_orders
        WHERE delivery_status = 'completed' AND created_date < DATE '2022-05-09' GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT entity_id, experiment_id, perseus_client_id, variant, ifnull(orders, 0) AS order_count,
    ifnull(gmv, 0) / 1e6 AS gmv_local, ifnull(profit, 0) / 1e6 AS profit_local,
    ifnull(earlier_gmv, 0) / 1e6 AS pre_gmv_local
FROM test_exposures NATURAL LEFT JOIN during NATURAL LEFT JOIN earlier
