WITH periods AS (
    SELECT line_id, failed / total_inspected AS rate, name[5:] AS sensor, value
    FROM inspection_conditions
    UNPIVOT (value FOR name IN (avg_temperature_c, avg_pressure_bar, avg_vibration_mm_s,
                                avg_power_kw, avg_throughput_units_hr))
    WHERE reading_count > 0 AND total_inspected > 0
)
SELECT line_id, sensor, count(*) AS period_count,
    if(count(*) >= 3 AND count(DISTINCT rate) > 1 AND count(DISTINCT round(value, 10)) > 1,
       corr(rate, value), NULL) AS correlation
FROM periods
GROUP BY ALL
