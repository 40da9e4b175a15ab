SELECT * FROM cvr3_per_day
NATURAL LEFT JOIN (
    SELECT created_date, entity_id, experiment_id, target_group, variant, shop_list_sessions, cvr, cvr2
    FROM cvr2_per_day
)
