SELECT entity_id, experiment_id, target_group, variant, bin, bin / 4 AS bin_low, (bin + 1) / 4 AS bin_high,
    count(*) AS order_rows
FROM (
    SELECT *, actual_df_paid_by_customer AS fee, if(fee = 0, 0, ceil(fee * 4) - 1)::BIGINT AS bin
    FROM clean_orders
)
WHERE fee IS NOT NULL
GROUP BY ALL
