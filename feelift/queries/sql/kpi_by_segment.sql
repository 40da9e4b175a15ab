SELECT entity_id, experiment_id, target_group, variant, dimension, segment,
    count(DISTINCT order_id) AS tot_orders,
    sum(micros(gmv_local)) / 1e6 AS tot_gmv_local,
    sum(micros(gross_profit_local)) / 1e6 AS tot_profit_local,
    sum(micros(actual_df_paid_by_customer)) / 1e6 / count(DISTINCT order_id) AS avg_df_local,
    sum(micros(gross_profit_local)) / 1e6 / count(DISTINCT order_id) AS avg_profit_local
FROM clean_orders UNPIVOT INCLUDE NULLS (segment FOR dimension IN (
    df_voucher_flag, fd_subscription_flag, dps_customer_tag, vertical_type, payment_type, zone_name
))
GROUP BY ALL
