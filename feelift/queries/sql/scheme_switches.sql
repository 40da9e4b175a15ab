SELECT entity_id, experiment_id, dps_session_id, vendor_code, count(*) AS quotes,
    count(DISTINCT scheme_id) AS scheme_count, count(*) FILTER (scheme_id <> earlier) AS switches,
    first(scheme_id ORDER BY created_at, scheme_id) AS first_scheme_id,
    last(scheme_id ORDER BY created_at, scheme_id) AS last_scheme_id
FROM (
    SELECT *, lag(scheme_id) OVER (
        PARTITION BY entity_id, experiment_id, dps_session_id, vendor_code ORDER BY created_at, scheme_id
    ) AS earlier
    FROM (
        SELECT DISTINCT entity_id, experiment_id, dps_session_id, vendor_code, created_at, scheme_id
        FROM pricing_log_rows WHERE scheme_id IS NOT NULL
    )
)
GROUP BY ALL HAVING scheme_count > 1
