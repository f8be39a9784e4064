SELECT r.line_id, r.timestamp, f.event_timestamp AS last_failure_at,
    (epoch_us(r.timestamp) - epoch_us(f.event_timestamp)) / 3.6e9 AS hours_since_failure
FROM reading_times r
ASOF LEFT JOIN failure_stops f ON r.line_id = f.line_id AND r.timestamp >= f.event_timestamp
