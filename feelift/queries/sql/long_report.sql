SELECT * EXCLUDE (place)
FROM variant_deltas NATURAL LEFT JOIN all_pvalues JOIN published_variables USING (variable)
