WITH devices AS (
    SELECT *, if(min(x) OVER test = max(x) OVER test, 0, regr_slope(y, x) OVER test) AS theta,
        y - theta * (x - avg(x) OVER test) AS adjusted
    FROM (SELECT *, pre_gmv_local AS x, gmv_local AS y FROM device_outcomes)
    WINDOW test AS (PARTITION BY entity_id, experiment_id)
), tests AS (
    SELECT entity_id, experiment_id, any_value(theta) AS slope,
        if(min(y) = max(y), NULL, 1 - var_pop(adjusted) / var_pop(y)) AS reduction
    FROM devices GROUP BY ALL
), arms AS (
    SELECT entity_id, experiment_id, variant, favg(y) AS raw, favg(adjusted) AS mean,
        var_samp(adjusted) / count(*) AS spread
    FROM devices GROUP BY ALL
), paired AS (
    SELECT entity_id, experiment_id, v.variant, v.raw - c.raw AS raw_gap, v.mean - c.mean AS gap,
        sqrt(v.spread + c.spread) AS noise, if(noise < 1e-9, NULL, gap / noise) AS z
    FROM arms v LEFT JOIN (SELECT * FROM arms WHERE variant = 'Control') c USING (entity_id, experiment_id)
    WHERE v.variant <> 'Control'
)
SELECT entity_id, experiment_id, variant, six_places(slope) AS theta, six_places(raw_gap) AS raw_difference,
    six_places(gap) AS adjusted_difference, six_places(noise) AS std_error,
    round(chi_square_tail(z * z, 1), 6) AS p_value, six_places(reduction) AS variance_reduction
FROM paired NATURAL JOIN tests
