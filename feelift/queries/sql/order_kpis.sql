SELECT entity_id, experiment_id, target_group, variant, tot_orders,
    df / 1e6 AS tot_df_local,
    commission / 1e6 AS tot_commission_local,
    joker_vendor_fee / 1e6 AS tot_joker_vendor_fee_local,
    gmv / 1e6 AS tot_gmv_local,
    gfv / 1e6 AS tot_gfv_local,
    sof / 1e6 AS tot_sof_local,
    surge_fee / 1e6 AS tot_surge_fee_local,
    service_fee / 1e6 AS tot_service_fee_local,
    rev / 1e6 AS tot_rev_local,
    del_costs / 1e6 AS tot_del_costs_local,
    profit / 1e6 AS tot_profit_local,
    df / (tot_orders * 1000000) AS avg_df_local,
    commission / (tot_orders * 1000000) AS avg_commission_local,
    joker_vendor_fee / (tot_orders * 1000000) AS avg_joker_vendor_fee_local,
    gmv / (tot_orders * 1000000) AS avg_gmv_local,
    gfv / (tot_orders * 1000000) AS avg_gfv_local,
    mov_local / (mov_local_rows * 1000000) AS avg_mov_local,
    sof / (tot_orders * 1000000) AS avg_sof_local,
    surge_fee / (tot_orders * 1000000) AS avg_surge_fee_local,
    service_fee / (tot_orders * 1000000) AS avg_service_fee_local,
    rev / (tot_orders * 1000000) AS avg_rev_local,
    del_costs / (tot_orders * 1000000) AS avg_del_costs_local,
    profit / (tot_orders * 1000000) AS avg_profit_local,
    travel_time / (travel_time_rows * 1000000) AS avg_travel_time,
    delivery_dist / (delivery_dist_rows * 1000000) AS avg_delivery_dist,
    fleet_delay / (fleet_delay_rows * 1000000) AS avg_fleet_delay
FROM order_sums
WHERE created_date IS NULL
