WITH periods AS (
    SELECT line_id, epoch_us(event_timestamp) AS opens, epoch_us(end_timestamp) AS closes,
        max(closes) OVER (PARTITION BY line_id ORDER BY event_timestamp, ingest_seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM machine_states
    WHERE line_id IS NOT NULL AND end_timestamp > event_timestamp
),
lines AS (
    SELECT line_id, count(*) AS period_count, count(*) FILTER (opens < reach) AS overlap_count,
        count(*) FILTER (opens > reach) AS gap_count,
        sum(if(opens > reach, opens - reach, 0)) AS gaps,
        max(closes) - min(opens) - gaps AS covered,
        sum(closes - opens) AS lengths
    FROM periods
    GROUP BY line_id
)
SELECT line_id, period_count, overlap_count, covered / 6e7 AS covered_min,
    (lengths - covered) / 6e7 AS excess_min, gap_count, gaps / 6e7 AS gap_min
FROM lines
