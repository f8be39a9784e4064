SELECT * EXCLUDE (_duplicate_dropped) FROM silver_sensor
