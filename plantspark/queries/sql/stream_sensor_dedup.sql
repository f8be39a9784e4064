SELECT ingest_seq, timestamp, line_id, machine_state, temperature_c, pressure_bar, vibration_mm_s,
    power_kw, throughput_units_hr, is_anomaly_flag, _is_valid
FROM first_readings
