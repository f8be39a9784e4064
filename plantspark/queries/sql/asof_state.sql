SELECT r.ingest_seq, r.line_id, r.timestamp, r.machine_state,
    coalesce(s.machine_state, 'Idle') AS logged_state,
    s.event_timestamp AS state_start,
    coalesce(r.machine_state = logged_state, false) AS agrees
FROM sensor_readings r
ASOF LEFT JOIN logged_states s ON r.line_id = s.line_id AND r.timestamp >= s.event_timestamp
