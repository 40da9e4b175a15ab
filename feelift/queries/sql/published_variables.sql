SELECT unnest(names) AS variable, generate_subscripts(names, 1) AS place
FROM (SELECT [
    'tot_orders_adj', 'corr_factor', 'tot_df_local_adj', 'tot_commission_local_adj',
    'tot_joker_vendor_fee_local_adj', 'tot_gmv_local_adj', 'tot_gfv_local_adj', 'tot_sof_local_adj',
    'tot_surge_fee_local_adj', 'tot_service_fee_local_adj', 'tot_rev_local_adj', 'tot_del_costs_local_adj',
    'tot_profit_local_adj', 'avg_df_local', 'avg_commission_local', 'avg_joker_vendor_fee_local',
    'avg_gmv_local', 'avg_gfv_local', 'avg_mov_local', 'avg_sof_local', 'avg_surge_fee_local',
    'avg_service_fee_local', 'avg_rev_local', 'avg_del_costs_local', 'avg_profit_local', 'avg_travel_time',
    'avg_delivery_dist', 'avg_fleet_delay', 'total_sessions', 'shop_menu_sessions', 'checkout_sessions',
    'checkout_transaction_sessions', 'transactions', 'users', 'vendor_count', 'zone_count', 'CVR3', 'mCVR4',
    'shop_list_sessions', 'CVR', 'CVR2'
] AS names)
