SELECT entity_id, order_id, platform_order_code, commission_rate, sof_local,
    CASE e.region IN ('Europe', 'Asia') WHEN true THEN shop_fee WHEN false THEN order_fee END
        AS actual_df_paid_by_customer,
    df_voucher_flag,
    if(is_free_delivery_subscription_order, 'Subscription FD Order', 'Non-Subscription FD Order')
        AS fd_subscription_flag
FROM order_amounts
LEFT JOIN order_subscriptions USING (uuid, created_date_utc)
LEFT JOIN active_entities e USING (entity_id)
WHERE population = 'all'
