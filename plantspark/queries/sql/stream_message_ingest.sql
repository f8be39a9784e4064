SELECT * EXCLUDE (malformed) FROM sensor_json_ingest WHERE NOT malformed
