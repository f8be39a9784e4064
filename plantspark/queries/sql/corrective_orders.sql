SELECT * FROM silver_maintenance
WHERE _is_valid AND maintenance_type = 'Corrective' AND start_timestamp IS NOT NULL
