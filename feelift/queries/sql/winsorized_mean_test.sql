SELECT * EXCLUDE (form, exposure_week, complete_week) FROM device_tests
WHERE form = 'winsorized' AND metric <> 'pre_gmv_local'
