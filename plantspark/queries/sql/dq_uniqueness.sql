WITH keys (domain, copies, versions) AS (
    SELECT 'sensor', count(*), count(DISTINCT r)
    FROM (SELECT * EXCLUDE (ingest_seq) FROM typed_readings) r GROUP BY timestamp, line_id
    UNION ALL
    SELECT 'machine_state', count(*), count(DISTINCT r)
    FROM (SELECT * EXCLUDE (ingest_seq, _overlap, _is_valid) FROM silver_machine_state) r
    GROUP BY event_id
    UNION ALL
    SELECT 'quality', count(*), count(DISTINCT r) FROM silver_quality r GROUP BY inspection_id
    UNION ALL
    SELECT 'maintenance', count(*), count(DISTINCT r) FROM silver_maintenance r GROUP BY work_order_id
    UNION ALL
    SELECT 'erp', count(*), count(DISTINCT r) FROM silver_erp r GROUP BY order_id
)
SELECT domain, sum(copies)::BIGINT AS row_count, count(*) AS distinct_keys,
    count(*) FILTER (copies > 1) AS repeated_keys,
    count(*) FILTER (versions > 1) AS conflicting_keys,
    distinct_keys / row_count * 100 AS uniqueness_pct
FROM keys
GROUP BY domain
