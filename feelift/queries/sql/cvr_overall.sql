SELECT * FROM cvr3_overall
NATURAL LEFT JOIN (
    SELECT entity_id, experiment_id, target_group, variant, shop_list_sessions, cvr, cvr2
    FROM cvr2_overall
)
