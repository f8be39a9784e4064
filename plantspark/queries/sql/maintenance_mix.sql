WITH types AS (
    SELECT maintenance_type, sum(work_order_count)::BIGINT AS work_order_count
    FROM maintenance_summary
    GROUP BY ALL
)
SELECT *, work_order_count / nullif(sum(work_order_count) OVER (), 0) AS share FROM types
