WITH filled AS (
    SELECT * REPLACE (
        coalesce(last_value(temperature_c IGNORE NULLS) OVER so_far,
                 median(temperature_c) OVER line) AS temperature_c,
        coalesce(last_value(pressure_bar IGNORE NULLS) OVER so_far,
                 median(pressure_bar) OVER line) AS pressure_bar,
        coalesce(last_value(vibration_mm_s IGNORE NULLS) OVER so_far,
                 median(vibration_mm_s) OVER line) AS vibration_mm_s,
        coalesce(last_value(power_kw IGNORE NULLS) OVER so_far,
                 median(power_kw) OVER line) AS power_kw,
        coalesce(last_value(throughput_units_hr IGNORE NULLS) OVER so_far,
                 median(throughput_units_hr) OVER line) AS throughput_units_hr)
    FROM first_readings
    WHERE line_id IS NOT NULL AND timestamp IS NOT NULL
    WINDOW line AS (PARTITION BY line_id), so_far AS (PARTITION BY line_id ORDER BY timestamp)
    UNION ALL
    SELECT * FROM first_readings WHERE line_id IS NULL OR timestamp IS NULL
)
SELECT ingest_seq, timestamp, line_id, machine_state,
    temperature_c, pressure_bar, vibration_mm_s, power_kw, throughput_units_hr, is_anomaly_flag,
    (SELECT count(*) FROM sensor_readings) - count(*) OVER () AS _duplicate_dropped,
    _state_valid, _temperature_c_valid, _pressure_bar_valid, _vibration_mm_s_valid,
    _power_kw_valid, _throughput_units_hr_valid, _is_valid,
    timestamp::DATE AS date,
    hour(timestamp)::INT AS hour,
    CASE WHEN hour BETWEEN 6 AND 13 THEN 'Day' WHEN hour BETWEEN 14 AND 21 THEN 'Evening'
         WHEN hour IS NOT NULL THEN 'Night' END AS shift,
    week(timestamp)::INT AS week
FROM filled
