SELECT line_id, timestamp,
    (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY line_id ORDER BY timestamp)))
        / 1e6 AS delta_seconds
FROM reading_times
