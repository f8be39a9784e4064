SELECT domain, composite_score,
    row_number() OVER (ORDER BY composite_score NULLS LAST, domain)::INT AS position,
    coalesce(composite_score >= 90, false) AS meets_target,
    avg(composite_score::DECIMAL(9, 2)) OVER () AS platform_score,
    if(platform_score >= 90, 'Reliable', 'Needs attention') AS status,
    count(*) OVER () AS domains_assessed,
    count(*) FILTER (composite_score >= 90) OVER () AS domains_on_target
FROM domain_scores
