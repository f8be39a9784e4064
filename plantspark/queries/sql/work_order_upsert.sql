WITH winners AS (
    SELECT * EXCLUDE (ingest_seq) FROM maintenance_updates
    WHERE work_order_id IS NOT NULL
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY work_order_id)
),
merged AS (
    SELECT *, 'kept' AS origin FROM maintenance_records ANTI JOIN winners USING (work_order_id)
    UNION ALL
    SELECT *, 'updated' FROM winners SEMI JOIN maintenance_records USING (work_order_id)
    UNION ALL
    SELECT *, 'inserted' FROM winners ANTI JOIN maintenance_records USING (work_order_id)
)
SELECT * EXCLUDE (origin) REPLACE (if(duration_hr::TEXT LIKE '%nan', NULL, duration_hr) AS duration_hr),
    coalesce(duration_hr > 0 AND duration_hr::TEXT NOT LIKE '%nan', false) AS _is_valid, origin
FROM merged
