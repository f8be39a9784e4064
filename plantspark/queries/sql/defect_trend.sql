SELECT line_id, date - (isodow(date) - 1)::INT AS week_start, defect_category,
    count(*) AS inspection_count, sum(failed)::BIGINT AS failed_units
FROM silver_quality
WHERE _is_valid AND line_id IS NOT NULL AND date IS NOT NULL AND defect_category IS NOT NULL
GROUP BY ALL
