SELECT form, entity_id, experiment_id, variant, exposure_week, complete_week, metric, n AS n_variant, n_control,
    six_places(mean) AS mean_variant, six_places(base) AS mean_control, six_places(gap) AS difference,
    six_places(noise) AS std_error, six_places(gap - 1.96 * noise) AS ci_low,
    six_places(gap + 1.96 * noise) AS ci_high, round(chi_square_tail(z * z, 1), 6) AS p_value
FROM device_comparisons
