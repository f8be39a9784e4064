WITH counts AS (
    SELECT line_id,
        sum(if(maintenance_type = 'Corrective', work_order_count, 0))::BIGINT AS corrective,
        sum(if(maintenance_type = 'Preventive', work_order_count, 0))::BIGINT AS preventive,
        sum(if(maintenance_type = 'Emergency', work_order_count, 0))::BIGINT AS emergency
    FROM maintenance_summary
    GROUP BY ALL
)
SELECT *,
    round_even(corrective / nullif(corrective + preventive, 0) * 100 * 100, 0) / 100
        AS corrective_pct,
    round_even(preventive / nullif(corrective + preventive, 0) * 100 * 100, 0) / 100
        AS preventive_pct
FROM counts
