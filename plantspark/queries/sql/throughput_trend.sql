SELECT line_id, date, count(*) AS reading_count, avg(throughput_units_hr) AS avg_throughput
FROM silver_sensor
WHERE machine_state = 'Running' AND line_id IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
