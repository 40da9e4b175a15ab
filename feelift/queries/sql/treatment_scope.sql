SELECT created_date, entity_id, experiment_id, variant, events_ga_session_id,
    string_agg(DISTINCT target_group, ', ' ORDER BY target_group) AS all_tgs_per_ga_session,
    string_agg(DISTINCT vendor_code, ', ' ORDER BY vendor_code) AS all_vendor_codes_per_ga_session,
    max(if(target_group GLOB 'TG[0-9]*', 'Y', 'N')) AS session_in_treatment_flag
FROM clean_sessions
WHERE target_group <> 'Unknown'
GROUP BY ALL
