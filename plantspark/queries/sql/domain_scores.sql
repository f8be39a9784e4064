-- The data-quality scores of the five silver tables.
WITH passes AS (
    SELECT 'sensor' AS domain, count(*) AS row_count,
        (count(timestamp) + count(line_id) + count(machine_state) + count(temperature_c)
            + count(pressure_bar) + count(vibration_mm_s) + count(power_kw)
            + count(throughput_units_hr)) / 8 AS complete,
        count(*) FILTER (temperature_c BETWEEN 0 AND 200 AND pressure_bar BETWEEN 0 AND 15
            AND vibration_mm_s BETWEEN 0 AND 30 AND power_kw BETWEEN 0 AND 400
            AND throughput_units_hr BETWEEN 0 AND 200) AS valid,
        count(*) FILTER (_state_valid) AS consistent,
        count(DISTINCT {t: timestamp, l: line_id}) AS different,
        count(*) AS fresh
    FROM silver_sensor
    UNION ALL
    SELECT 'machine_state', count(*),
        (count(event_id) + count(line_id) + count(machine_state) + count(event_timestamp)
            + count(duration_min)) / 5,
        count(*) FILTER (_state_valid),
        count(*) FILTER (duration_min > 0),
        count(DISTINCT [event_id]),
        count(*) FILTER (end_timestamp > event_timestamp)
    FROM silver_machine_state
    UNION ALL
    SELECT 'quality', count(*),
        (count(inspection_id) + count(line_id) + count(timestamp) + count(total_inspected)
            + count(passed) + count(failed)) / 6,
        count(*) FILTER (passed + failed = total_inspected),
        count(*) FILTER (_fpy_valid),
        count(DISTINCT [inspection_id]),
        count(timestamp)
    FROM silver_quality
    UNION ALL
    SELECT 'maintenance', count(*),
        (count(work_order_id) + count(line_id) + count(maintenance_type) + count(start_timestamp)
            + count(duration_hr)) / 5,
        count(*) FILTER (maintenance_type IN ('Corrective', 'Preventive', 'Emergency')),
        count(*) FILTER (_duration_valid),
        count(DISTINCT [work_order_id]),
        count(start_timestamp)
    FROM silver_maintenance
    UNION ALL
    SELECT 'erp', count(*),
        (count(order_id) + count(line_id) + count(order_date) + count(planned_units)
            + count(actual_units)) / 5,
        count(*) FILTER (planned_units > 0),
        count(*) FILTER (_attainment_valid),
        count(DISTINCT [order_id]),
        count(order_date)
    FROM silver_erp
)
SELECT domain, row_count,
    coalesce(round_even(complete / n * 100 * 100, 0) / 100, 0) AS score_completeness,
    round_even(valid / n * 100 * 100, 0) / 100 AS score_validity,
    round_even(consistent / n * 100 * 100, 0) / 100 AS score_consistency,
    round_even(different / n * 100 * 100, 0) / 100 AS score_uniqueness,
    round_even(fresh / n * 100 * 100, 0) / 100 AS score_freshness,
    round_even((score_completeness * 0.25 + score_validity * 0.25 + score_consistency * 0.20
        + score_uniqueness * 0.15 + score_freshness * 0.15) * 100, 0) / 100 AS composite_score
FROM (SELECT *, nullif(row_count, 0) AS n FROM passes)
