WITH dimensions AS (
    SELECT domain,
        unnest(['completeness', 'validity', 'consistency', 'uniqueness', 'freshness']) AS dimension,
        unnest([score_completeness, score_validity, score_consistency, score_uniqueness,
                score_freshness]) AS score,
        unnest([95, 95, 97, 99, 98])::DOUBLE AS threshold
    FROM domain_scores
)
SELECT *,
    coalesce(score < threshold, false) AS is_issue,
    if(is_issue, round(threshold - score, 2), NULL) AS gap,
    upper(dimension[1]) || dimension[2:] || ' below threshold ('
        || (round_even(round(score * 100) / 10, 0) / 10) || '% < ' || threshold
        || '%; gap: ' || gap || '%)' AS message
FROM dimensions
