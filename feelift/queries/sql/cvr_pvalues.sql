WITH sides AS (
    SELECT entity_id, experiment_id, target_group, variant,
        unnest(['CVR', 'CVR2', 'CVR3', 'mCVR4']) AS variable,
        unnest([transactions, transactions, transactions, checkout_transaction_sessions]) AS x_variant,
        unnest([total_sessions, shop_list_sessions, shop_menu_sessions, checkout_sessions]) AS n_variant
    FROM cvr_overall
), paired AS (
    SELECT v.*, c.x_variant AS x_control, c.n_variant AS n_control,
        squared_proportion_z(v.x_variant, v.n_variant, c.x_variant, c.n_variant) AS statistic
    FROM sides v
    LEFT JOIN (SELECT * FROM sides WHERE variant = 'Control') c
        USING (entity_id, experiment_id, target_group, variable)
    WHERE v.variant <> 'Control'
)
SELECT * EXCLUDE (statistic),
    CASE WHEN variable IN ('CVR3', 'mCVR4') OR target_group IN ('TS', 'TGx_Non_TG')
        THEN round(chi_square_tail(statistic, 1), 4) END AS p_value
FROM paired
