WITH work AS (
    SELECT DISTINCT work_order_id, line_id, maintenance_type, start_timestamp, end_timestamp
    FROM silver_maintenance
    WHERE _is_valid AND line_id IS NOT NULL AND end_timestamp > start_timestamp
),
spans AS (
    SELECT *,
        (SELECT avg(vibration_mm_s) FROM silver_sensor r
         WHERE r.line_id = s.line_id AND machine_state = 'Running' AND _vibration_mm_s_valid
             AND r.timestamp >= s.opens AND r.timestamp < s.opens + INTERVAL 4 HOUR) AS vib,
        (SELECT sum(passed) / nullif(sum(total_inspected), 0) FROM silver_quality q
         WHERE q.line_id = s.line_id AND _is_valid
             AND q.timestamp >= s.opens AND q.timestamp < s.opens + INTERVAL 4 HOUR) AS fpy
    FROM (SELECT DISTINCT line_id, unnest([start_timestamp - INTERVAL 4 HOUR, end_timestamp]) AS opens FROM work) s
)
SELECT w.*, b.vib AS vib_before, a.vib AS vib_after, b.fpy AS fpy_before, a.fpy AS fpy_after,
    ((SELECT min(epoch_us(m.start_timestamp)) FROM silver_maintenance m
      WHERE m._is_valid AND m.line_id = w.line_id AND m.maintenance_type IN ('Corrective', 'Emergency')
          AND m.start_timestamp >= w.end_timestamp) - epoch_us(w.end_timestamp)) / 3600e6 AS hours_to_next_repair
FROM work w
JOIN spans b ON b.line_id = w.line_id AND b.opens = w.start_timestamp - INTERVAL 4 HOUR
JOIN spans a ON a.line_id = w.line_id AND a.opens = w.end_timestamp
