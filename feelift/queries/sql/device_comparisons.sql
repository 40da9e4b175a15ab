WITH arms AS (
    SELECT * EXCLUDE (y), count(*) AS n, sum(micros(y)) / 1e6 / count(*) AS mean, var_samp(y) AS spread
    FROM device_values GROUP BY ALL
)
SELECT v.*, ifnull(c.n, 0) AS n_control, c.mean AS base, v.mean - c.mean AS gap,
    sqrt(v.spread / v.n + c.spread / c.n) AS noise, gap / nullif(noise, 0) AS z
FROM arms v
LEFT JOIN (SELECT * FROM arms WHERE variant = 'Control') c
    USING (form, exposure_week, complete_week, entity_id, experiment_id, metric)
WHERE v.variant <> 'Control'
