WITH daily AS (
    SELECT * FROM (
        SELECT created_date, entity_id, experiment_id, target_group, variant, COLUMNS('^(tot|avg)_')::DOUBLE
        FROM kpi_per_day
    ) UNPIVOT INCLUDE NULLS (amount FOR variable IN (COLUMNS('^(tot|avg)_')))
), differences AS (
    SELECT entity_id, experiment_id, target_group, v.variant, variable, micros(v.amount) - micros(c.amount) AS d
    FROM daily v JOIN daily c USING (created_date, entity_id, experiment_id, target_group, variable)
    WHERE c.variant = 'Control'
), ties AS (
    SELECT * EXCLUDE (d), abs(d) AS size, count(*) AS t, count(*) FILTER (d > 0) AS positive
    FROM differences WHERE d <> 0 GROUP BY ALL
), ranked AS (
    SELECT *, sum(t) OVER smaller - (t - 1) / 2 AS mean_rank
    FROM ties
    WINDOW smaller AS (PARTITION BY entity_id, experiment_id, target_group, variant, variable ORDER BY size)
), tested AS (
    SELECT entity_id, experiment_id, target_group, variant, variable, sum(t) AS n, sum(positive * mean_rank) AS v,
        (v - n * (n + 1) / 4) / sqrt(n * (n + 1) * (2 * n + 1) / 24 - sum(t ** 3 - t) / 48) AS z
    FROM ranked GROUP BY entity_id, experiment_id, target_group, variant, variable
), gaps AS (
    SELECT entity_id, experiment_id, variable, bool_or(amount IS NULL) AS incomplete FROM daily GROUP BY ALL
)
SELECT entity_id, experiment_id, target_group, variant, variable, ifnull(n, 0)::BIGINT AS n_pairs,
    ifnull(v, 0) AS v_statistic, round(chi_square_tail(z * z, 1), 4) AS p_value, incomplete
FROM overall_measures NATURAL JOIN gaps NATURAL LEFT JOIN tested
WHERE variant <> 'Control'
