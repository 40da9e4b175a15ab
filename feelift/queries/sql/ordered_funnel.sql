WITH visits AS (
    SELECT entity_id, experiment_id, target_group, variant, events_ga_session_id, vendor_code,
        min(epoch_us(event_time)) FILTER (event_action = 'shop_details.loaded') AS page,
        list(epoch_us(event_time)) FILTER (event_action = 'checkout.loaded') AS checkouts,
        list(epoch_us(event_time)) FILTER (event_action = 'transaction') AS purchases
    FROM clean_sessions WHERE events_ga_session_id IS NOT NULL AND vendor_code IS NOT NULL GROUP BY ALL
), checked_out AS (
    SELECT *, list_min([t FOR t IN checkouts IF t >= page]) AS checkout FROM visits WHERE page IS NOT NULL
)
SELECT entity_id, experiment_id, target_group, variant, count(*) AS page_visits,
    count(checkout) AS checkout_visits, count(purchase) AS purchase_visits,
    median((purchase - page) / 1e6) AS median_seconds
FROM (SELECT *, list_min([t FOR t IN purchases IF t >= checkout]) AS purchase FROM checked_out)
GROUP BY ALL
