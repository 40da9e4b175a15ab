WITH devices AS (
    SELECT *, sum(y) OVER arm / nullif(sum(order_count) OVER arm, 0) AS ratio
    FROM device_outcomes UNPIVOT (y FOR metric IN (gmv_local AS gmv_per_order, profit_local AS profit_per_order))
    WINDOW arm AS (PARTITION BY entity_id, experiment_id, variant, metric)
), arms AS (
    SELECT entity_id, experiment_id, variant, metric, any_value(ratio) AS ratio,
        var_samp(y - ratio * order_count) / count(*) / avg(order_count) ** 2 AS spread
    FROM devices GROUP BY ALL
), paired AS (
    SELECT v.*, c.ratio AS base, v.ratio - c.ratio AS gap, sqrt(v.spread + c.spread) AS noise,
        if(noise < 1e-9, NULL, gap / noise) AS z
    FROM arms v
    LEFT JOIN (SELECT * FROM arms WHERE variant = 'Control') c USING (entity_id, experiment_id, metric)
    WHERE v.variant <> 'Control'
)
SELECT entity_id, experiment_id, variant, metric, six_places(ratio) AS ratio_variant,
    six_places(base) AS ratio_control, six_places(gap) AS difference, six_places(noise) AS std_error,
    round(chi_square_tail(z * z, 1), 6) AS p_value
FROM paired
