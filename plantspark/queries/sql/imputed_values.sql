WITH measured AS (
    SELECT ingest_seq, sensor FROM typed_readings
    UNPIVOT (value FOR sensor IN
        (temperature_c, pressure_bar, vibration_mm_s, power_kw, throughput_units_hr))
)
SELECT ingest_seq, line_id, timestamp, sensor, value
FROM sensor_values ANTI JOIN measured USING (ingest_seq, sensor)
