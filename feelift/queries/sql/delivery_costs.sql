SELECT entity_id, order_id, platform_order_code,
    sum(costs) AS delivery_costs_local, sum(costs_eur) AS delivery_costs_eur
FROM delivery_leg_pairs
GROUP BY ALL
