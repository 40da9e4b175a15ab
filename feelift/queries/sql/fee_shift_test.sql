WITH gaps AS (
    SELECT entity_id, experiment_id, target_group, v.variant, edge.bin,
        sum(if(h.variant = v.variant, h.order_rows, 0))::BIGINT AS n_variant,
        sum(if(h.variant = 'Control', h.order_rows, 0))::BIGINT AS n_control,
        round(sum(if(h.variant = 'Control' AND h.bin <= edge.bin, h.order_rows, 0)) / nullif(n_control, 0)
            - sum(if(h.variant = v.variant AND h.bin <= edge.bin, h.order_rows, 0)) / n_variant, 9) AS gap
    FROM (SELECT DISTINCT entity_id, experiment_id, target_group, variant FROM fee_histogram) v
    NATURAL JOIN (SELECT DISTINCT entity_id, experiment_id, target_group, bin FROM fee_histogram) edge
    JOIN fee_histogram h USING (entity_id, experiment_id, target_group)
    WHERE v.variant <> 'Control'
    GROUP BY entity_id, experiment_id, target_group, v.variant, edge.bin
), widest AS (
    SELECT DISTINCT ON (entity_id, experiment_id, target_group, variant) * EXCLUDE (bin, gap), gap AS shift,
        gap ** 2 * n_variant * n_control / (n_variant + n_control) AS square
    FROM gaps ORDER BY abs(gap) DESC, gap DESC
)
SELECT * EXCLUDE (square),
    if(square < 1e-4, 1, round(list_sum([2 * (-1) ** (k + 1) * exp(-2 * k * k * square) FOR k IN range(1, 500)]), 4))
        AS p_value
FROM widest
