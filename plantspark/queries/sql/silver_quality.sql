SELECT * REPLACE (
        if(first_pass_yield::TEXT LIKE '%nan', NULL, first_pass_yield) AS first_pass_yield,
        if(scrap_rate::TEXT LIKE '%nan', NULL, scrap_rate) AS scrap_rate),
    coalesce(passed + failed = total_inspected AND scrap_count + rework_count = failed, false)
        AS _totals_consistent,
    coalesce(first_pass_yield BETWEEN 0 AND 1 AND first_pass_yield::TEXT NOT LIKE '%nan', false)
        AS _fpy_valid,
    _totals_consistent AND _fpy_valid AS _is_valid,
    timestamp::DATE AS date,
    week(timestamp)::INT AS week
FROM quality_inspections
