SELECT entity_id, experiment_id, variant, comparison, count(gap) AS compared_rows,
    count(*) - count(gap) AS missing_rows, count(*) FILTER (abs(micros(gap)) >= 10000) AS differing_rows,
    sum(micros(gap)) / 1e6 AS gap_total, max(abs(micros(gap))) / 1e6 AS max_abs_gap
FROM (
    SELECT *, unnest(['paid_fee', 'quoted_fee', 'small_order_fee', 'basket']) AS comparison,
        unnest([
            actual_df_paid_by_customer - delivery_fee_local_cdwh,
            dps_delivery_fee_local - delivery_fee_original_local_pd,
            sof_local - sof_cdwh,
            gfv_local - gfv_local_cdwh
        ]) AS gap
    FROM order_fact
)
GROUP BY ALL
