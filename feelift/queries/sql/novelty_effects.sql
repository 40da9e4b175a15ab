SELECT * EXCLUDE (form) FROM device_tests WHERE form = 'weekly'
