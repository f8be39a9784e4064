WITH breaches AS (
    SELECT line_id, sensor, timestamp, value,
        timestamp - lag(timestamp) OVER (PARTITION BY line_id, sensor ORDER BY timestamp) AS pause
    FROM typed_readings
    UNPIVOT (value FOR sensor IN
        (temperature_c, pressure_bar, vibration_mm_s, power_kw, throughput_units_hr))
    WHERE line_id IS NOT NULL AND timestamp IS NOT NULL AND value NOT BETWEEN 0 AND
        CASE sensor WHEN 'pressure_bar' THEN 15 WHEN 'vibration_mm_s' THEN 30
                    WHEN 'power_kw' THEN 400 ELSE 200 END
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 10 MINUTE)
        OVER (PARTITION BY line_id, sensor ORDER BY timestamp) AS episode
    FROM breaches
)
SELECT line_id, sensor, min(timestamp) AS first_at, max(timestamp) AS last_at,
    count(*) AS breach_count, min(value) AS min_value, max(value) AS max_value
FROM numbered
GROUP BY line_id, sensor, episode
