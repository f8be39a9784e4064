WITH factors AS (
    SELECT line_id, date, availability, performance,
        coalesce(first_pass_yield, quality) AS quality, first_pass_yield IS NOT NULL AS is_measured
    FROM oee_daily LEFT JOIN quality_kpis USING (line_id, date)
)
SELECT * EXCLUDE (is_measured),
    round_even(availability * performance * quality * 1e4, 0) / 1e4 AS oee, is_measured
FROM factors
