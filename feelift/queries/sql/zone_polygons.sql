SELECT * EXCLUDE (west, east, south, north) FROM test_zone_shapes
