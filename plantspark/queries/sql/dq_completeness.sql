WITH cells AS (
    SELECT 'sensor' AS domain, * FROM (
        SELECT COLUMNS(['timestamp', 'line_id', 'machine_state', 'temperature_c', 'pressure_bar',
            'vibration_mm_s', 'power_kw', 'throughput_units_hr']) IS NULL FROM silver_sensor)
    UNION ALL BY NAME
    SELECT 'machine_state' AS domain, * FROM (
        SELECT COLUMNS(['event_id', 'line_id', 'machine_state', 'event_timestamp', 'duration_min'])
            IS NULL FROM silver_machine_state)
    UNION ALL BY NAME
    SELECT 'quality' AS domain, * FROM (
        SELECT COLUMNS(['inspection_id', 'line_id', 'timestamp', 'total_inspected', 'passed',
            'failed']) IS NULL FROM silver_quality)
    UNION ALL BY NAME
    SELECT 'maintenance' AS domain, * FROM (
        SELECT COLUMNS(['work_order_id', 'line_id', 'maintenance_type', 'start_timestamp',
            'duration_hr']) IS NULL FROM silver_maintenance)
    UNION ALL BY NAME
    SELECT 'erp' AS domain, * FROM (
        SELECT COLUMNS(['order_id', 'line_id', 'order_date', 'planned_units', 'actual_units'])
            IS NULL FROM silver_erp)
)
SELECT domain, column_name, count(*) AS row_count, count(*) FILTER (missing) AS missing_count,
    (row_count - missing_count) / row_count * 100 AS completeness_pct
FROM cells UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (domain))))
GROUP BY domain, column_name
