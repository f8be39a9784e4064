WITH old AS (SELECT * EXCLUDE (load_no) FROM order_extracts WHERE load_no = 1),
new AS (SELECT * EXCLUDE (load_no) FROM order_extracts WHERE load_no = 2),
different AS ((FROM old EXCEPT FROM new) UNION (FROM new EXCEPT FROM old)),
counts AS (
    SELECT order_id, count(*) FILTER (load_no = 1) AS old_rows,
        count(*) FILTER (load_no = 2) AS new_rows
    FROM order_extracts
    WHERE order_id IN (SELECT order_id FROM different)
    GROUP BY ALL
)
SELECT order_id,
    CASE WHEN old_rows = 0 THEN 'inserted' WHEN new_rows = 0 THEN 'deleted' ELSE 'updated' END
        AS change_type,
    old_rows, new_rows
FROM counts
