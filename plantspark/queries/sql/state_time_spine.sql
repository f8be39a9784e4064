WITH spans AS (
    SELECT DISTINCT line_id,
        date_trunc('minute', min(event_timestamp) OVER ()) AS earliest,
        date_trunc('minute', max(event_timestamp) OVER ()) AS latest
    FROM logged_states
),
grid AS (
    SELECT line_id, unnest(generate_series(earliest, latest, INTERVAL 1 MINUTE)) AS timestamp
    FROM spans
)
SELECT g.line_id, g.timestamp, coalesce(s.machine_state, 'Idle') AS machine_state
FROM grid g
ASOF LEFT JOIN logged_states s ON g.line_id = s.line_id AND g.timestamp >= s.event_timestamp
