SELECT entity_id, order_id, o.platform_order_code, delivery_costs_local, revenue_local, revenue_eur,
    revenue_local - delivery_costs_local AS gross_profit_local,
    revenue_eur - delivery_costs_local / rate AS gross_profit_eur
FROM order_amounts o LEFT JOIN delivery_costs USING (entity_id, order_id)
WHERE population = 'all'
