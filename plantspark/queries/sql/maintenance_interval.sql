SELECT r.line_id, r.timestamp, w.start_timestamp AS last_corrective_at,
    (epoch_us(r.timestamp) - epoch_us(w.start_timestamp)) / 8.64e10 AS days_since_corrective
FROM reading_times r
ASOF LEFT JOIN corrective_orders w ON r.line_id = w.line_id AND r.timestamp >= w.start_timestamp
