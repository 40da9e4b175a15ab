SELECT *,
    sum(devices) OVER (PARTITION BY entity_id, experiment_a, experiment_b, variant_a)
        * sum(devices) OVER (PARTITION BY entity_id, experiment_a, experiment_b, variant_b)
        / sum(devices) OVER (PARTITION BY entity_id, experiment_a, experiment_b) AS expected_devices
FROM (
    SELECT entity_id, a.id AS experiment_a, b.id AS experiment_b, a.variant AS variant_a,
        b.variant AS variant_b, count(DISTINCT customer.user_id) AS devices
    FROM pricing_logs, unnest(customer.experiments) one(a), unnest(customer.experiments) other(b)
    WHERE created_date BETWEEN DATE '2022-05-09' AND DATE '2022-06-13'
        AND customer.user_id IS NOT NULL AND a.id < b.id
        AND a.variant IN ('Control', 'Variation1', 'Variation2')
        AND b.variant IN ('Control', 'Variation1', 'Variation2')
    GROUP BY ALL
)
