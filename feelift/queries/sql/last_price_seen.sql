SELECT DISTINCT ON (entity_id, experiment_id, dps_session_id, vendor_code) *
FROM pricing_log_rows
ORDER BY created_at DESC, scheme_id DESC, vendor_price_scheme_type DESC, created_date DESC, variant DESC,
    endpoint DESC, perseus_id DESC, vertical_parent DESC, session_timestamp DESC
