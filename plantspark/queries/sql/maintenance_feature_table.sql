WITH points AS (
    SELECT DISTINCT line_id, date_trunc('hour', timestamp) + INTERVAL 1 HOUR AS as_of
    FROM reading_times
),
aged AS (
    SELECT line_id, timestamp, vibration_mm_s AS v, unnest(range(1, 25)) AS age
    FROM first_readings
    WHERE _vibration_mm_s_valid
),
vibration AS (
    SELECT line_id, date_trunc('hour', timestamp) + to_hours(age) AS as_of,
        avg(v) FILTER (age <= 1) AS vib_mean_1h, stddev_samp(v) FILTER (age <= 1) AS vib_std_1h,
        avg(v) FILTER (age <= 4) AS vib_mean_4h, stddev_samp(v) FILTER (age <= 4) AS vib_std_4h,
        avg(v) AS vib_mean_24h, stddev_samp(v) AS vib_std_24h
    FROM aged
    GROUP BY ALL
)
SELECT p.*, vibration.* EXCLUDE (line_id, as_of),
    (epoch_us(p.as_of) - (
        SELECT epoch_us(max(event_timestamp)) FROM failure_stops f
        WHERE f.line_id = p.line_id AND event_timestamp <= p.as_of
    )) / 3.6e9 AS hours_since_failure,
    (epoch_us(p.as_of) - (
        SELECT epoch_us(max(start_timestamp)) FROM corrective_orders w
        WHERE w.line_id = p.line_id AND start_timestamp <= p.as_of
    )) / 8.64e10 AS days_since_corrective,
    (
        SELECT coalesce(sum(duration_min), 0) / 60 FROM silver_machine_state s
        WHERE s.line_id = p.line_id AND _is_valid AND machine_state = 'Running'
            AND end_timestamp <= p.as_of
    ) AS runtime_hr,
    (
        SELECT avg(first_pass_yield) FROM quality_kpis q
        WHERE q.line_id = p.line_id AND q.date BETWEEN p.as_of::DATE - 7 AND p.as_of::DATE - 1
    ) AS fpy_7d
FROM points p LEFT JOIN vibration USING (line_id, as_of)
