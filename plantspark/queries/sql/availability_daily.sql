WITH minutes AS (
    SELECT line_id, event_timestamp::DATE AS date,
        coalesce(sum(duration_min) FILTER (machine_state = 'Running'), 0) AS up,
        coalesce(sum(duration_min) FILTER (machine_state = 'Unplanned Downtime'), 0) AS down
    FROM silver_machine_state
    WHERE _is_valid AND line_id IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT line_id, date,
    round_even(if(up + down > 0, up / (up + down), 1) * 1e4, 0) / 1e4 AS availability
FROM minutes
