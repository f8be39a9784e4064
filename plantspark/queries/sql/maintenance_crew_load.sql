-- Shifts change on the hour, so orders are cut into clock hours. The load rises only where a piece begins.
WITH orders AS (
    SELECT DISTINCT work_order_id, line_id, maintenance_type, start_timestamp, end_timestamp, technicians
    FROM silver_maintenance
    WHERE _is_valid AND technicians > 0 AND end_timestamp > start_timestamp
),
numbered AS (SELECT *, row_number() OVER () AS order_no FROM orders),
hours AS (
    SELECT *, unnest(range(date_trunc('hour', start_timestamp), end_timestamp, INTERVAL 1 HOUR)) AS h
    FROM numbered
),
pieces AS (
    SELECT *, h::DATE AS date,
        CASE WHEN hour(h) BETWEEN 6 AND 13 THEN 'Day' WHEN hour(h) BETWEEN 14 AND 21 THEN 'Evening'
             ELSE 'Night' END AS shift,
        greatest(start_timestamp, h) AS opens, least(end_timestamp, h + INTERVAL 1 HOUR) AS closes,
        technicians * (epoch_us(closes) - epoch_us(opens)) AS micros
    FROM hours
),
loads AS (
    SELECT date, shift, instant, sum(technicians)::BIGINT AS at_work
    FROM (SELECT DISTINCT h, opens AS instant FROM pieces) JOIN pieces USING (h)
    WHERE opens <= instant AND instant < closes
    GROUP BY ALL
),
peaks AS (
    SELECT date, shift, max(at_work) AS peak_technicians, first(instant ORDER BY at_work DESC, instant) AS peak_at
    FROM loads
    GROUP BY ALL
),
totals AS (
    SELECT date, shift, count(DISTINCT order_no) AS order_count, sum(micros) / 3.6e9 AS technician_hr,
        sum(if(maintenance_type IN ('Corrective', 'Emergency'), micros, 0)) / 3.6e9 AS repair_technician_hr
    FROM pieces
    GROUP BY ALL
)
SELECT * FROM totals JOIN peaks USING (date, shift)
