SELECT line_id, date_trunc('hour', timestamp) AS hour_start, count(*) AS row_count,
    100 * sum(filled_cells) / (8 * row_count) AS score_completeness,
    100 * count(*) FILTER (in_range) / row_count AS score_validity,
    100 * count(*) FILTER (_state_valid) / row_count AS score_consistency,
    score_completeness < 95 OR score_validity < 95 OR score_consistency < 97 AS is_issue
FROM flagged_readings
WHERE line_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY line_id, hour_start
