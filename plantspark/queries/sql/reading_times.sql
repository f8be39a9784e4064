SELECT DISTINCT line_id, timestamp FROM sensor_readings
WHERE line_id IS NOT NULL AND timestamp IS NOT NULL
