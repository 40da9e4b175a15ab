SELECT entity_id, experiment_id, target_group, variant, tot_orders,
    trunc(tot_orders * (1 + corr_factor))::BIGINT AS tot_orders_adj,
    half_even_ratio(users_control - users_variant, users_variant) AS corr_factor,
    half_even_ratio(df, 1000000) AS tot_df_local,
    half_even_ratio(df * users_control, users_variant * 1000000) AS tot_df_local_adj,
    half_even_ratio(commission, 1000000) AS tot_commission_local,
    half_even_ratio(commission * users_control, users_variant * 1000000) AS tot_commission_local_adj,
    half_even_ratio(joker_vendor_fee, 1000000) AS tot_joker_vendor_fee_local,
    half_even_ratio(joker_vendor_fee * users_control, users_variant * 1000000) AS tot_joker_vendor_fee_local_adj,
    half_even_ratio(gmv, 1000000) AS tot_gmv_local,
    half_even_ratio(gmv * users_control, users_variant * 1000000) AS tot_gmv_local_adj,
    half_even_ratio(gfv, 1000000) AS tot_gfv_local,
    half_even_ratio(gfv * users_control, users_variant * 1000000) AS tot_gfv_local_adj,
    half_even_ratio(sof, 1000000) AS tot_sof_local,
    half_even_ratio(sof * users_control, users_variant * 1000000) AS tot_sof_local_adj,
    half_even_ratio(surge_fee, 1000000) AS tot_surge_fee_local,
    half_even_ratio(surge_fee * users_control, users_variant * 1000000) AS tot_surge_fee_local_adj,
    half_even_ratio(service_fee, 1000000) AS tot_service_fee_local,
    half_even_ratio(service_fee * users_control, users_variant * 1000000) AS tot_service_fee_local_adj,
    half_even_ratio(rev, 1000000) AS tot_rev_local,
    half_even_ratio(rev * users_control, users_variant * 1000000) AS tot_rev_local_adj,
    half_even_ratio(del_costs, 1000000) AS tot_del_costs_local,
    half_even_ratio(del_costs * users_control, users_variant * 1000000) AS tot_del_costs_local_adj,
    half_even_ratio(profit, 1000000) AS tot_profit_local,
    half_even_ratio(profit * users_control, users_variant * 1000000) AS tot_profit_local_adj,
    half_even_ratio(df, tot_orders * 1000000) AS avg_df_local,
    half_even_ratio(commission, tot_orders * 1000000) AS avg_commission_local,
    half_even_ratio(joker_vendor_fee, tot_orders * 1000000) AS avg_joker_vendor_fee_local,
    half_even_ratio(gmv, tot_orders * 1000000) AS avg_gmv_local,
    half_even_ratio(gfv, tot_orders * 1000000) AS avg_gfv_local,
    half_even_ratio(mov_local, mov_local_rows * 1000000) AS avg_mov_local,
    half_even_ratio(sof, tot_orders * 1000000) AS avg_sof_local,
    half_even_ratio(surge_fee, tot_orders * 1000000) AS avg_surge_fee_local,
    half_even_ratio(service_fee, tot_orders * 1000000) AS avg_service_fee_local,
    half_even_ratio(rev, tot_orders * 1000000) AS avg_rev_local,
    half_even_ratio(del_costs, tot_orders * 1000000) AS avg_del_costs_local,
    half_even_ratio(profit, tot_orders * 1000000) AS avg_profit_local,
    half_even_ratio(travel_time, travel_time_rows * 1000000) AS avg_travel_time,
    half_even_ratio(delivery_dist, delivery_dist_rows * 1000000) AS avg_delivery_dist,
    half_even_ratio(fleet_delay, fleet_delay_rows * 1000000) AS avg_fleet_delay
FROM order_sums NATURAL LEFT JOIN corr_factor_overall
WHERE created_date IS NULL
