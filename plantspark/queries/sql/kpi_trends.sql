SELECT 'oee' AS metric, line_id, date::VARCHAR AS period, oee AS value, 0.85::DOUBLE AS target
FROM oee_daily
UNION ALL
SELECT 'availability', line_id, date::VARCHAR, availability, NULL FROM oee_daily
UNION ALL
SELECT 'attainment_pct', line_id, printf('%04d-W%02d', year, week), attainment_pct, 95
FROM production_attainment
