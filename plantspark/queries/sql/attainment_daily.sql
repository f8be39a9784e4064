WITH days AS (
    SELECT line_id, order_date,
        coalesce(sum(planned_units), 0)::BIGINT AS planned_units,
        coalesce(sum(actual_units), 0)::BIGINT AS actual_units
    FROM silver_erp
    WHERE _is_valid AND line_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, round_even(actual_units / nullif(planned_units, 0) * 100 * 100, 0) / 100 AS attainment_pct
FROM days
