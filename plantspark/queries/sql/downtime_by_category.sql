WITH states AS (
    SELECT machine_state, sum(total_downtime_min) AS total_downtime_min,
        round_even(sum(total_downtime_min) / 60 * 10, 0) / 10 AS hours
    FROM downtime_breakdown
    GROUP BY ALL
)
SELECT *, hours / nullif(sum(hours) OVER (), 0) AS share FROM states
