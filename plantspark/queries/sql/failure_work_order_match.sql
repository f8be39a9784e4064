SELECT s.ingest_seq, s.event_id, s.line_id, s.event_timestamp,
    count(w.line_id) AS match_count,
    first(w.work_order_id ORDER BY w.start_timestamp, w.work_order_id NULLS LAST) AS work_order_id,
    (epoch_us(min(w.start_timestamp)) - epoch_us(s.event_timestamp)) / 6e7 AS response_min
FROM failure_stops s
LEFT JOIN (
    FROM silver_maintenance WHERE _is_valid AND maintenance_type IN ('Corrective', 'Emergency')
) w ON w.line_id = s.line_id
    AND w.start_timestamp < s.end_timestamp AND w.end_timestamp > s.event_timestamp
WHERE s.end_timestamp > s.event_timestamp
GROUP BY s.ingest_seq, s.event_id, s.line_id, s.event_timestamp
