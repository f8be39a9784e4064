WITH fences AS (
    SELECT line_id, machine_state, sensor, count(*) AS value_count,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM sensor_values
    WHERE machine_state IN ('Running', 'Idle', 'Planned Downtime', 'Unplanned Downtime',
        'Maintenance Mode')
    GROUP BY line_id, machine_state, sensor
)
SELECT fences.*, count(*) FILTER (value < lower_fence OR value > upper_fence) AS outlier_count
FROM fences JOIN sensor_values USING (line_id, machine_state, sensor)
GROUP BY ALL
