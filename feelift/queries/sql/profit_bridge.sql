WITH totals AS (
    SELECT entity_id, experiment_id, scope AS target_group, variant, count(DISTINCT order_id) AS orders,
        count(DISTINCT order_id) FILTER (known) AS priced, fsum(gross_profit_local) AS profit,
        [
            fsum(actual_df_paid_by_customer) FILTER (known), fsum(commission_local) FILTER (known),
            fsum(joker_vendor_fee_local) FILTER (known), fsum(service_fee_local) FILTER (known),
            fsum(sof_local) FILTER (known), -fsum(delivery_costs_local) FILTER (known)
        ] AS parts
    FROM (SELECT *, gross_profit_local IS NOT NULL AS known FROM orders_in_scopes)
    GROUP BY entity_id, experiment_id, scope, variant
), cells AS (
    SELECT * REPLACE (
        ifnull(orders, 0) AS orders, ifnull(priced, 0) AS priced, ifnull(profit, 0) AS profit,
        [ifnull(parts[i], 0) FOR i IN range(1, 7)] AS parts
    )
    FROM totals NATURAL FULL JOIN corr_factor_overall
), paired AS (
    SELECT entity_id, experiment_id, target_group, v.variant, 1 + v.corr_factor AS scale,
        v.profit * scale - c.profit AS change,
        coalesce(c.profit / nullif(c.orders, 0), v.profit / nullif(v.orders, 0), 0) AS per_order,
        coalesce(c.profit / nullif(c.priced, 0), v.profit / nullif(v.priced, 0), 0) AS per_priced_order,
        [
            (v.orders * scale - c.orders) * per_order, (v.priced * per_priced_order - v.orders * per_order) * scale
        ] AS volume,
        v.priced / nullif(c.priced, 0) AS growth, list_zip(v.parts, c.parts) AS pairs
    FROM cells v
    LEFT JOIN (SELECT * FROM cells WHERE variant = 'Control') c USING (entity_id, experiment_id, target_group)
    WHERE v.variant <> 'Control'
)
SELECT entity_id, experiment_id, target_group, variant,
    unnest([
        'order_volume', 'unknown_profit', 'delivery_fee', 'commission', 'flash_offer_fee', 'service_fee',
        'small_order_fee', 'delivery_cost', 'other'
    ]) AS component,
    unnest(effects || [change - list_sum(effects)]) AS effect
FROM (SELECT *, volume || [ifnull(p[1] - p[2] * growth, 0) * scale FOR p IN pairs] AS effects FROM paired)
