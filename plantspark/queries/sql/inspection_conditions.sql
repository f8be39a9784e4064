WITH periods AS (
    SELECT line_id, timestamp,
        sum(total_inspected)::BIGINT AS total_inspected, sum(failed)::BIGINT AS failed
    FROM silver_quality
    WHERE _is_valid AND line_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT p.*,
    count(r.ingest_seq) AS reading_count,
    avg(temperature_c) AS avg_temperature_c,
    avg(pressure_bar) AS avg_pressure_bar,
    avg(vibration_mm_s) AS avg_vibration_mm_s,
    avg(power_kw) AS avg_power_kw,
    avg(throughput_units_hr) AS avg_throughput_units_hr
FROM periods p
LEFT JOIN (FROM first_readings WHERE _is_valid) r ON r.line_id = p.line_id
    AND r.timestamp >= p.timestamp AND r.timestamp < p.timestamp + INTERVAL 30 MINUTE
GROUP BY ALL
