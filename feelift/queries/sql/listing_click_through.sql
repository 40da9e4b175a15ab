WITH shown AS (
    SELECT entity_id, experiment_id, variant, dps_session_id AS ga_dps_session_id, vendor_code,
        min(created_at) AS shown_at
    FROM pricing_log_rows WHERE endpoint = 'MultipleFee' GROUP BY ALL
), followed AS (
    SELECT entity_id, experiment_id, shown.variant, ga_dps_session_id, vendor_code,
        bool_or(event_time >= shown_at AND event_action = 'shop_details.loaded') AS was_opened,
        bool_or(event_time >= shown_at AND event_action = 'transaction') AS was_bought
    FROM shown LEFT JOIN session_events USING (entity_id, experiment_id, ga_dps_session_id, vendor_code)
    GROUP BY ALL
)
SELECT entity_id, experiment_id, ifnull(tg_name, 'Non_TG') AS target_group, variant, count(*) AS impressions,
    count(*) FILTER (was_opened) AS opened, count(*) FILTER (was_bought) AS bought,
    opened / impressions AS open_rate, bought / impressions AS buy_rate
FROM followed
NATURAL LEFT JOIN (SELECT DISTINCT entity_id, test_id AS experiment_id, vendor_code, tg_name FROM target_groups)
GROUP BY entity_id, experiment_id, tg_name, variant
