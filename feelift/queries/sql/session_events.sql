SELECT DISTINCT * EXCLUDE (lon, lat, country_code), 'POINT(' || lon || ' ' || lat || ')' AS ga_location
FROM tagged_events
