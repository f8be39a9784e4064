SELECT line_id,
    round_even(sum(round(first_pass_yield * 1e4)) / count(first_pass_yield), 0) / 1e4 AS avg_fpy,
    round_even(sum(round(scrap_rate * 1e4)) / count(scrap_rate), 0) / 1e4 AS avg_scrap_rate,
    sum(total_scrap)::BIGINT AS total_scrap,
    sum(total_rework)::BIGINT AS total_rework,
    sum(total_inspected)::BIGINT AS total_inspected,
    sum(total_rework) / nullif(sum(total_scrap), 0) AS rework_scrap_ratio
FROM quality_kpis
GROUP BY ALL
