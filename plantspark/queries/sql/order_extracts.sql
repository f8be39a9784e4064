-- Both full extracts of the production orders, with NaN as null.
SELECT * REPLACE (if(attainment_pct::TEXT LIKE '%nan', NULL, attainment_pct) AS attainment_pct)
FROM (
    SELECT 1 AS load_no, * FROM erp_production_orders
    UNION ALL
    SELECT 2 AS load_no, * FROM erp_orders_reload
)
