-- The first reading to arrive for each time and line.
SELECT * FROM flagged_readings
QUALIFY row_number() OVER (PARTITION BY timestamp, line_id ORDER BY ingest_seq) = 1
