WITH paired AS (
    SELECT entity_id, experiment_id, v.variant, as_of_date, v.p_value,
        v.transactions AS x1, nullif(v.shop_menu_sessions, 0) AS n1,
        c.transactions AS x2, nullif(c.shop_menu_sessions, 0) AS n2,
        x1 / n1 - x2 / n2 AS change, (x1 + x2) / (n1 + n2) AS q,
        if(x1 <= n1 AND x2 <= n2, nullif(q * (1 - q) * (1 / n1 + 1 / n2), 0), NULL) AS noise
    FROM cumulative_conversion v
    LEFT JOIN (SELECT * FROM cumulative_conversion WHERE variant = 'Control') c
        USING (entity_id, experiment_id, as_of_date)
    WHERE v.variant <> 'Control'
), weighed AS (
    SELECT *, ln(noise / (noise + 0.0004)) / 2 + 0.0004 * change ** 2 / (2 * noise * (noise + 0.0004)) AS evidence
    FROM paired
)
SELECT entity_id, experiment_id, variant, as_of_date, change AS cvr3_change, p_value AS fixed_p_value,
    if(count(evidence) OVER so_far > 0, round(exp(-greatest(max(evidence) OVER so_far, 0)), 4), NULL)
        AS sequential_p_value
FROM weighed
WINDOW so_far AS (PARTITION BY entity_id, experiment_id, variant ORDER BY as_of_date)
