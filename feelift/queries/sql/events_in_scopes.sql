SELECT * REPLACE (scope AS target_group), target_group <> 'Unknown' AS at_vendor,
    events_ga_session_id AS session_id
FROM (
    SELECT *, unnest(CASE session_in_treatment_flag
        WHEN 'Y' THEN [target_group, 'TGx_Non_TG', 'TS']
        WHEN 'N' THEN [target_group, 'TGx_Non_TG']
        ELSE [target_group] END) AS scope
    FROM enriched_sessions
)
