-- Shifts change on the hour, so periods are cut into clock hours.
WITH hours AS (
    SELECT *, unnest(range(date_trunc('hour', event_timestamp), end_timestamp, INTERVAL 1 HOUR)) AS h
    FROM silver_machine_state
    WHERE _is_valid AND line_id IS NOT NULL AND end_timestamp > event_timestamp
),
pieces AS (
    SELECT line_id, h::DATE AS date, machine_state,
        CASE WHEN hour(h) BETWEEN 6 AND 13 THEN 'Day' WHEN hour(h) BETWEEN 14 AND 21 THEN 'Evening'
             ELSE 'Night' END AS shift,
        epoch_us(least(end_timestamp, h + INTERVAL 1 HOUR))
            - epoch_us(greatest(event_timestamp, h)) AS micros
    FROM hours
),
minutes AS (
    SELECT line_id, date, shift,
        sum(if(machine_state = 'Running', micros, 0)) / 6e7 AS running_min,
        sum(if(machine_state = 'Unplanned Downtime', micros, 0)) / 6e7 AS unplanned_min
    FROM pieces
    GROUP BY ALL
),
rates AS (
    SELECT line_id, date, shift, avg(throughput_units_hr) AS throughput
    FROM silver_sensor
    WHERE machine_state = 'Running'
    GROUP BY ALL
)
SELECT minutes.*,
    coalesce(running_min / nullif(running_min + unplanned_min, 0), 1) AS availability,
    least(coalesce(throughput, 0) / 95, 1) AS performance,
    availability * performance * 0.948 AS oee
FROM minutes LEFT JOIN rates USING (line_id, date, shift)
