WITH facts AS (
    SELECT line_id, date, 1 AS reading, vibration_mm_s FROM silver_sensor WHERE _is_valid
    UNION ALL BY NAME
    SELECT line_id, event_timestamp::DATE AS date, machine_state, duration_min
    FROM silver_machine_state WHERE _is_valid
    UNION ALL BY NAME
    SELECT line_id, date, total_inspected, failed FROM silver_quality WHERE _is_valid
    UNION ALL BY NAME
    SELECT line_id, start_timestamp::DATE AS date, duration_hr
    FROM silver_maintenance WHERE _is_valid
    UNION ALL BY NAME
    SELECT line_id, order_date AS date, planned_units, actual_units FROM silver_erp WHERE _is_valid
)
SELECT line_id, date,
    count(reading) AS reading_count,
    avg(vibration_mm_s) AS avg_vibration,
    coalesce(sum(duration_min) FILTER (machine_state = 'Running'), 0) AS running_min,
    count(*) FILTER (machine_state = 'Unplanned Downtime') AS failure_count,
    coalesce(sum(total_inspected), 0)::BIGINT AS total_inspected,
    coalesce(sum(failed), 0)::BIGINT AS total_failed,
    coalesce(sum(duration_hr), 0) AS maintenance_hr,
    coalesce(sum(planned_units), 0)::BIGINT AS planned_units,
    coalesce(sum(actual_units), 0)::BIGINT AS actual_units
FROM facts
WHERE line_id IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
