WITH planned AS (
    SELECT entity_id, test_id AS experiment_id, v.variant, max(v.share) AS share
    FROM experiment_setups, unnest(variations) listed(v)
    WHERE v.variant IN ('Control', 'Variation1', 'Variation2') AND v.share > 0 GROUP BY ALL
), counted AS (
    SELECT entity_id, experiment_id, variant, share / sum(share) OVER test AS planned_share,
        count(perseus_client_id) AS devices, sum(devices) OVER test * planned_share AS expected_devices
    FROM planned NATURAL LEFT JOIN test_exposures
    GROUP BY entity_id, experiment_id, variant, share
    WINDOW test AS (PARTITION BY entity_id, experiment_id)
), tested AS (
    SELECT *, sum((devices - expected_devices) ** 2 / expected_devices) OVER test AS statistic,
        count(*) OVER test - 1 AS freedom
    FROM counted WHERE expected_devices > 0
    WINDOW test AS (PARTITION BY entity_id, experiment_id)
)
SELECT * EXCLUDE (statistic, freedom), round(statistic, 6) AS chi_square,
    if(freedom = 0, NULL, round(chi_square_tail(statistic, freedom), 6)) AS p_value
FROM tested
