SELECT source_row, created_date, order_placed_at, o.entity_id, zone_name, variant, experiment_id,
    perseus_client_id, dps_customer_tag, order_id, scheme_id, vendor_id,
    ifnull(tg_name, 'Non_TG') AS target_group, vertical_type, minimum AS mov_local, dps_surge_fee_local,
    dps_delivery_fee_local, service_fee AS service_fee_local, gmv_local, gfv_local, commission_local,
    joker_vendor_fee_local, commission_rate, sof_local, delivery_costs_local, revenue_local, revenue_eur,
    revenue_local - delivery_costs_local AS gross_profit_local,
    revenue_eur - delivery_costs_local / rate AS gross_profit_eur,
    dps_mean_delay, dps_travel_time, delivery_distance_m, actual_dt,
    finance.value.delivery_fee_local AS delivery_fee_local_cdwh, finance.value.gbv_local AS gfv_local_cdwh,
    charged AS sof_cdwh, finance.payment_type,
    shop.delivery_fee_original_local AS delivery_fee_original_local_pd,
    CASE entity_region IN ('Europe', 'Asia') WHEN true THEN shop_fee WHEN false THEN order_fee END
        AS actual_df_paid_by_customer,
    df_voucher_flag,
    if(is_free_delivery_subscription_order, 'Subscription FD Order', 'Non-Subscription FD Order')
        AS fd_subscription_flag
FROM order_amounts o
LEFT JOIN order_subscriptions USING (uuid, created_date_utc)
LEFT JOIN delivery_costs USING (entity_id, order_id)
LEFT JOIN target_groups g ON g.entity_id = o.entity_id AND test_id = experiment_id AND vendor_code = vendor_id
WHERE population = 'located'
