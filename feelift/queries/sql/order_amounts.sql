-- The fees and revenue of every order ('all') and of the orders in test zones ('located').
WITH candidates AS (
    SELECT 'all' AS population, o.*, w AS finance
    FROM numbered_orders o
    LEFT JOIN warehouse_orders w ON w.global_entity_id = o.entity_id AND w.order_id = o.platform_order_code
    UNION ALL BY NAME
    SELECT 'located' AS population, * FROM located_orders
), matched AS (
    SELECT o.*, d AS shop, d.uuid, d.created_date_utc,
        o.dps_minimum_order_value_local AS minimum, nullif(o.exchange_rate, 0) AS rate,
        o.finance.value.mov_customer_fee_local AS charged,
        o.is_delivery_fee_covered_by_discount OR o.is_delivery_fee_covered_by_voucher AS covered
    FROM candidates o
    LEFT JOIN order_details d ON d.global_entity_id = o.entity_id AND d.code = o.platform_order_code
        AND d.created_date_utc = o.created_date
)
SELECT *,
    micros(commission_local) AS commission, micros(commission_base_local) AS base,
    half_up_ratio(commission, base) AS commission_rate,
    if(gfv_local >= minimum, 0, ifnull(charged, minimum - gfv_local)) AS sof_local,
    ifnull(shop.delivery_fee_local, if(covered, 0, dps_delivery_fee_local)) AS shop_fee,
    if(covered IS FALSE, delivery_fee_local, 0) AS order_fee,
    if(covered IS FALSE, 'No DF Voucher', 'DF Voucher') AS df_voucher_flag,
    shop_fee + commission_local + joker_vendor_fee_local + ifnull(service_fee, 0)
        + ifnull(charged, if(gfv_local < minimum, minimum - gfv_local, 0)) AS revenue_local,
    ifnull(shop.delivery_fee_local / rate, if(covered, 0, dps_delivery_fee_eur))
        + commission_eur + joker_vendor_fee_eur + ifnull(service_fee / rate, 0)
        + ifnull(charged / rate, if(gfv_local < minimum, (minimum - gfv_local) / rate, 0)) AS revenue_eur
FROM matched
