SELECT * REPLACE (if(attainment_pct::TEXT LIKE '%nan', NULL, attainment_pct) AS attainment_pct),
    coalesce(attainment_pct BETWEEN 0 AND 150 AND attainment_pct::TEXT NOT LIKE '%nan', false)
        AS _attainment_valid,
    _attainment_valid AS _is_valid
FROM erp_production_orders
