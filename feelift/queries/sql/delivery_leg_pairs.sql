SELECT leg.* EXCLUDE (created_date), link.platform_order_code,
    greatest(leg.created_date, link.created_date) AS paired_on
FROM delivery_timings leg
JOIN logistics_orders link ON link.order_id = leg.order_id AND link.entity.id = leg.entity_id
WHERE leg.created_date BETWEEN DATE '2022-05-09' AND DATE '2022-06-13'
    AND link.created_date BETWEEN DATE '2022-05-09' AND DATE '2022-06-13'
