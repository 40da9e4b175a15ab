WITH profits AS (
    SELECT entity_id, experiment_id, f.variant, vendor_id,
        ifnull(sum(micros(gross_profit_local)) FILTER (o.variant = 'Control'), 0) / 1e6 AS profit_control,
        ifnull(sum(micros(gross_profit_local)) FILTER (o.variant = f.variant), 0) / 1e6
            * (1 + any_value(corr_factor)) AS profit_variant_adj
    FROM clean_orders o JOIN corr_factor_overall f USING (entity_id, experiment_id)
    WHERE f.target_group = 'TGx_Non_TG' AND f.variant <> 'Control' AND corr_factor IS NOT NULL
        AND vendor_id IS NOT NULL AND o.variant IN ('Control', f.variant)
    GROUP BY ALL
)
SELECT entity_id, experiment_id, variant,
    row_number() OVER (
        PARTITION BY entity_id, experiment_id, variant ORDER BY abs(profit_change) DESC, vendor_id
    )::INT AS mover_rank,
    vendor_id, profit_control, profit_variant_adj, profit_change
FROM (SELECT *, round(profit_variant_adj - profit_control, 6) AS profit_change FROM profits)
QUALIFY mover_rank <= 10
