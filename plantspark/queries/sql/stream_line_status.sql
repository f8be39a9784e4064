SELECT line_id, ingest_seq, timestamp, machine_state,
    temperature_c, pressure_bar, vibration_mm_s, power_kw, throughput_units_hr,
    (epoch_us(max(timestamp) OVER ()) - epoch_us(timestamp)) / 1e6 AS stale_seconds
FROM typed_readings
WHERE line_id IS NOT NULL AND timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY timestamp DESC, ingest_seq) = 1
