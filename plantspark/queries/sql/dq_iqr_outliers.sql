WITH fences AS (
    SELECT sensor, count(value) AS value_count,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM unnest(['temperature_c', 'pressure_bar', 'vibration_mm_s', 'power_kw',
                 'throughput_units_hr']) AS sensors (sensor)
    LEFT JOIN sensor_values USING (sensor)
    GROUP BY sensor
)
SELECT fences.*, count(*) FILTER (value < lower_fence OR value > upper_fence) AS outlier_count
FROM fences LEFT JOIN sensor_values USING (sensor)
GROUP BY ALL
