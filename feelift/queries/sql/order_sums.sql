-- Sums in millionths, per day and, under a null day, overall.
SELECT created_date, entity_id, experiment_id, scope AS target_group, variant,
    count(DISTINCT order_id) AS tot_orders,
    sum(micros(actual_df_paid_by_customer)) AS df,
    sum(micros(commission_local)) AS commission,
    sum(micros(joker_vendor_fee_local)) AS joker_vendor_fee,
    sum(micros(gmv_local)) AS gmv,
    sum(micros(gfv_local)) AS gfv,
    sum(micros(sof_local)) AS sof,
    sum(micros(dps_surge_fee_local)) AS surge_fee,
    sum(micros(service_fee_local)) AS service_fee,
    sum(micros(revenue_local)) AS rev,
    sum(micros(delivery_costs_local)) AS del_costs,
    sum(micros(gross_profit_local)) AS profit,
    sum(micros(mov_local)) AS mov_local, count(mov_local) AS mov_local_rows,
    sum(micros(dps_travel_time)) AS travel_time, count(dps_travel_time) AS travel_time_rows,
    sum(micros(delivery_distance_m / 1000)) AS delivery_dist, count(delivery_distance_m) AS delivery_dist_rows,
    sum(micros(dps_mean_delay)) AS fleet_delay, count(dps_mean_delay) AS fleet_delay_rows
FROM orders_in_scopes
GROUP BY entity_id, experiment_id, scope, variant, ROLLUP (created_date)
