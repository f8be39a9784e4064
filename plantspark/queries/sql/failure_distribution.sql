SELECT line_id, failure_category, count(*) AS work_order_count,
    count(*) / sum(count(*)) OVER (PARTITION BY line_id) AS share
FROM silver_maintenance
WHERE _is_valid AND line_id IS NOT NULL AND failure_category IS NOT NULL
GROUP BY line_id, failure_category
