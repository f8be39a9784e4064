SELECT line_id, machine_state, coalesce(sum(duration_min), 0) AS total_downtime_min
FROM silver_machine_state
WHERE line_id IS NOT NULL AND _state_valid AND machine_state != 'Running'
GROUP BY ALL
