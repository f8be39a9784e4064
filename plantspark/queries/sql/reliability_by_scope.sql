-- Reliability per line, once from the valid periods and once from all.
WITH hours AS (
    SELECT valid_only, line_id,
        count(*) FILTER (machine_state = 'Unplanned Downtime') AS n,
        coalesce(sum(duration_min) FILTER (machine_state = 'Running'), 0) / 60 AS running,
        coalesce(sum(duration_min) FILTER (machine_state = 'Maintenance Mode'), 0) / 60 AS repair,
        if(n > 0, running / n, running) AS mtbf,
        if(n > 0, repair / n, 0) AS mttr
    FROM (SELECT *, unnest([true, false]) AS valid_only FROM silver_machine_state)
    WHERE line_id IS NOT NULL AND (_is_valid OR NOT valid_only)
    GROUP BY valid_only, line_id
)
SELECT valid_only, line_id, n AS n_failure_events,
    round_even(running * 100, 0) / 100 AS total_running_hr,
    round_even(repair * 100, 0) / 100 AS total_repair_hr,
    round_even(mtbf * 100, 0) / 100 AS mtbf_hr,
    round_even(mttr * 100, 0) / 100 AS mttr_hr,
    round_even(if(mtbf + mttr > 0, mtbf / (mtbf + mttr), 1) * 1e4, 0) / 1e4 AS availability
FROM hours
