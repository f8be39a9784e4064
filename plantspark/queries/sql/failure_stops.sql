-- The valid unplanned stops.
SELECT * FROM silver_machine_state
WHERE _is_valid AND machine_state = 'Unplanned Downtime'
    AND line_id IS NOT NULL AND event_timestamp IS NOT NULL
