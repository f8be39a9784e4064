-- Sums of whole ten-thousandths keep ties exact.
SELECT line_id,
    round_even(sum(round(oee * 1e4)) / count(*), 0) / 1e4 AS avg_oee,
    round_even(sum(round(availability * 1e4)) / count(*), 0) / 1e4 AS avg_availability,
    round_even(sum(round(performance * 1e4)) / count(*), 0) / 1e4 AS avg_performance,
    round_even(sum(round(quality * 1e4)) / count(*), 0) / 1e4 AS avg_quality,
    round_even(sum(round(oee * 1e4)) / (10 * count(*)), 0) / 10 AS avg_oee_pct
FROM oee_daily
GROUP BY ALL
