SELECT * REPLACE (if(duration_min::TEXT LIKE '%nan', NULL, duration_min) AS duration_min),
    coalesce(machine_state IN ('Running', 'Idle', 'Planned Downtime', 'Unplanned Downtime',
        'Maintenance Mode'), false) AS _state_valid,
    line_id IS NOT NULL
        AND coalesce(event_timestamp < lag(end_timestamp) OVER in_order, false) AS _overlap,
    _state_valid AND NOT _overlap AS _is_valid
FROM machine_states
WINDOW in_order AS (PARTITION BY line_id ORDER BY event_timestamp NULLS LAST, ingest_seq)
