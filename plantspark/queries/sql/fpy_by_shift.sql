SELECT line_id, shift,
    sum(total_inspected)::BIGINT AS total_inspected,
    sum(passed)::BIGINT AS total_passed,
    sum(passed) / nullif(sum(total_inspected), 0) AS first_pass_yield
FROM silver_quality
WHERE _is_valid AND line_id IS NOT NULL AND shift IS NOT NULL
GROUP BY ALL
