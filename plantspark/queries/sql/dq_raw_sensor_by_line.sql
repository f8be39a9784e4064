WITH arrivals AS (
    SELECT *, timestamp < lag(timestamp) OVER (PARTITION BY line_id ORDER BY ingest_seq) AS late
    FROM flagged_readings
    WHERE line_id IS NOT NULL
)
SELECT line_id, count(*) AS row_count,
    round_even(sum(filled_cells) / (8 * row_count) * 100 * 100, 0) / 100 AS score_completeness,
    round_even(count(*) FILTER (in_range) / row_count * 100 * 100, 0) / 100 AS score_validity,
    round_even(count(*) FILTER (_state_valid) / row_count * 100 * 100, 0) / 100
        AS score_consistency,
    round_even(count(DISTINCT [timestamp]) / row_count * 100 * 100, 0) / 100 AS score_uniqueness,
    round_even(count(*) FILTER (late IS NOT TRUE) / row_count * 100 * 100, 0) / 100
        AS score_freshness,
    round_even((score_completeness * 0.25 + score_validity * 0.25 + score_consistency * 0.20
        + score_uniqueness * 0.15 + score_freshness * 0.15) * 100, 0) / 100 AS composite_score
FROM arrivals
GROUP BY line_id
