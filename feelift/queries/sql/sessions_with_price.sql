SELECT e.*, vendor_price_scheme_type, scheme_id
FROM session_events e
LEFT JOIN (SELECT *, dps_session_id AS ga_dps_session_id FROM last_price_seen)
    USING (entity_id, experiment_id, created_date, vendor_code, ga_dps_session_id)
