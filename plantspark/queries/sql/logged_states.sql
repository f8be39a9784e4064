-- Of the periods of one line and start, the last to arrive.
SELECT line_id, event_timestamp, machine_state FROM machine_states
WHERE line_id IS NOT NULL AND event_timestamp IS NOT NULL
QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY line_id, event_timestamp)
