SELECT line_id, median(temperature_c) AS temperature_c, median(pressure_bar) AS pressure_bar,
    median(vibration_mm_s) AS vibration_mm_s, median(power_kw) AS power_kw,
    median(throughput_units_hr) AS throughput_units_hr
FROM first_readings
WHERE line_id IS NOT NULL AND timestamp IS NOT NULL
    AND coalesce(temperature_c, pressure_bar, vibration_mm_s, power_kw, throughput_units_hr) IS NOT NULL
GROUP BY line_id
