WITH tracked AS (
    SELECT entity_id, event.transaction_id AS code, min(created_date) AS tracked_on
    FROM (SELECT entity_id, created_date, unnest(events) AS event FROM app_sessions)
    WHERE event.event_action = 'transaction' GROUP BY ALL
), booked AS (
    SELECT entity_id, platform_order_code AS code, min(created_date) AS booked_on
    FROM session_orders GROUP BY ALL
)
SELECT entity_id, ifnull(booked_on, tracked_on) AS created_date,
    count(booked_on - tracked_on) AS matched,
    count(*) - count(booked_on) AS tracked_only,
    count(*) - count(tracked_on) AS booked_only,
    count(booked_on - tracked_on) / nullif(count(booked_on), 0) AS tracking_rate
FROM tracked FULL JOIN booked USING (entity_id, code)
WHERE code IS NOT NULL
GROUP BY ALL
