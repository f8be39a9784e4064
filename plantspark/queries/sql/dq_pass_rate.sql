WITH flags AS (
    SELECT 'sensor' AS domain, COLUMNS('_valid$') FROM silver_sensor
    UNION ALL BY NAME
    SELECT 'machine_state' AS domain, COLUMNS('_valid$'), NOT _overlap AS _no_overlap
    FROM silver_machine_state
    UNION ALL BY NAME
    SELECT 'quality' AS domain, COLUMNS('_valid$'), _totals_consistent FROM silver_quality
    UNION ALL BY NAME
    SELECT 'maintenance' AS domain, COLUMNS('_valid$') FROM silver_maintenance
    UNION ALL BY NAME
    SELECT 'erp' AS domain, COLUMNS('_valid$') FROM silver_erp
)
SELECT domain, flag[2:] AS rule, count(*) AS row_count, count(*) FILTER (NOT passes) AS failed_count,
    (row_count - failed_count) / row_count * 100 AS pass_pct
FROM flags UNPIVOT (passes FOR flag IN (COLUMNS(* EXCLUDE (domain))))
GROUP BY domain, flag
