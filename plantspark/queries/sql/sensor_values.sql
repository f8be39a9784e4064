-- One row per silver reading and non-null measurement.
SELECT ingest_seq, sensor, line_id, timestamp, machine_state, value
FROM silver_sensor
UNPIVOT (value FOR sensor IN
    (temperature_c, pressure_bar, vibration_mm_s, power_kw, throughput_units_hr))
