WITH held AS (
    SELECT line_id, timestamp, throughput_units_hr,
        least(lead(timestamp) OVER (PARTITION BY line_id ORDER BY timestamp),
              timestamp + INTERVAL 1 MINUTE) AS held_until
    FROM silver_sensor
    WHERE line_id IS NOT NULL AND timestamp IS NOT NULL AND _throughput_units_hr_valid
),
pieces AS (
    SELECT *, epoch_us(least(held_until, (date + 1)::TIMESTAMP))
        - epoch_us(greatest(timestamp, date::TIMESTAMP)) AS micros
    FROM (SELECT *, unnest([timestamp::DATE, timestamp::DATE + 1]) AS date FROM held)
),
metered AS (
    SELECT line_id, date, sum(micros) / 60e6 AS minutes,
        sum(throughput_units_hr * micros) / 3600e6 AS metered_units
    FROM pieces WHERE micros > 0
    GROUP BY ALL
)
SELECT line_id, date, coalesce(minutes, 0) AS covered_min, metered_units,
    actual_units AS reported_units, total_inspected AS inspected_units,
    actual_units / nullif(metered_units, 0) AS reported_to_metered
FROM metered
FULL JOIN (SELECT line_id, order_date AS date, actual_units FROM attainment_daily) USING (line_id, date)
FULL JOIN quality_kpis USING (line_id, date)
