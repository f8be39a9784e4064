SELECT line_id,
    sum(planned_units)::BIGINT AS total_planned,
    sum(actual_units)::BIGINT AS total_actual,
    round_even(sum(round(attainment_pct * 100)) / count(attainment_pct), 0) / 100
        AS avg_attainment_pct
FROM production_attainment
GROUP BY ALL
