-- Each frame is a microsecond short of its span, which leaves out the span's first instant.
SELECT line_id, timestamp,
    avg(vibration_mm_s) OVER h1 AS vib_mean_1h, stddev_samp(vibration_mm_s) OVER h1 AS vib_std_1h,
    avg(vibration_mm_s) OVER h4 AS vib_mean_4h, stddev_samp(vibration_mm_s) OVER h4 AS vib_std_4h,
    avg(vibration_mm_s) OVER h24 AS vib_mean_24h,
    stddev_samp(vibration_mm_s) OVER h24 AS vib_std_24h
FROM silver_sensor
WHERE line_id IS NOT NULL AND timestamp IS NOT NULL
WINDOW h1 AS (PARTITION BY line_id ORDER BY epoch_us(timestamp) RANGE 3599999999 PRECEDING),
    h4 AS (PARTITION BY line_id ORDER BY epoch_us(timestamp) RANGE 14399999999 PRECEDING),
    h24 AS (PARTITION BY line_id ORDER BY epoch_us(timestamp) RANGE 86399999999 PRECEDING)
