WITH cells AS (
    SELECT ingest_seq, timestamp, line_id, sensor, value,
        max({taken: timestamp, priority: -ingest_seq, value: value})
            FILTER (value IS NOT NULL AND timestamp IS NOT NULL AND line_id IS NOT NULL)
            OVER (PARTITION BY line_id, sensor ORDER BY ingest_seq) AS donor,
        coalesce(value, if(donor['taken'] <= timestamp, donor['value'], NULL)) AS filled
    FROM typed_readings
    UNPIVOT INCLUDE NULLS (value FOR sensor IN
        (temperature_c, pressure_bar, vibration_mm_s, power_kw, throughput_units_hr))
)
SELECT ingest_seq, timestamp, line_id,
    max(filled) FILTER (sensor = 'temperature_c') AS temperature_c,
    max(filled) FILTER (sensor = 'pressure_bar') AS pressure_bar,
    max(filled) FILTER (sensor = 'vibration_mm_s') AS vibration_mm_s,
    max(filled) FILTER (sensor = 'power_kw') AS power_kw,
    max(filled) FILTER (sensor = 'throughput_units_hr') AS throughput_units_hr,
    (count(filled) - count(value))::INT AS filled_count
FROM cells
GROUP BY ALL
