WITH members AS (
    SELECT line_id, vibration_mm_s,
        time_bucket(INTERVAL 15 MINUTE, timestamp) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM typed_readings
    WHERE line_id IS NOT NULL AND timestamp IS NOT NULL AND vibration_mm_s BETWEEN 0 AND 30
)
SELECT line_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS reading_count, avg(vibration_mm_s) AS vib_mean,
    stddev_samp(vibration_mm_s) AS vib_std, max(vibration_mm_s) AS vib_max
FROM members
GROUP BY ALL
