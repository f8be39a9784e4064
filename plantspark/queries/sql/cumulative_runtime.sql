SELECT ingest_seq, line_id, event_timestamp, machine_state,
    coalesce(sum(duration_min) FILTER (_is_valid AND machine_state = 'Running')
        OVER (PARTITION BY line_id ORDER BY event_timestamp, ingest_seq), 0) / 60 AS runtime_hr
FROM silver_machine_state
WHERE line_id IS NOT NULL AND event_timestamp IS NOT NULL
