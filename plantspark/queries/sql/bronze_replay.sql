WITH weeks AS (
    SELECT load_no, line_id, year(order_date)::INT AS year, week(order_date)::INT AS week,
        coalesce(sum(planned_units), 0)::BIGINT AS planned_units,
        coalesce(sum(actual_units), 0)::BIGINT AS actual_units
    FROM order_extracts
    WHERE attainment_pct BETWEEN 0 AND 150 AND line_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, round_even(actual_units / nullif(planned_units, 0) * 100 * 100, 0) / 100 AS attainment_pct
FROM weeks
