SELECT today.line_id, today.date, today.first_pass_yield,
    count(past.first_pass_yield) AS day_count, avg(past.first_pass_yield) AS fpy_7d
FROM quality_kpis today
JOIN quality_kpis past
    ON past.line_id = today.line_id AND past.date BETWEEN today.date - 6 AND today.date
GROUP BY ALL
