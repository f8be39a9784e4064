SELECT 'reliability' AS family, count(*) AS row_count, count(DISTINCT line_id) AS line_count
FROM reliability_kpis
UNION ALL SELECT 'oee_daily', count(*), count(DISTINCT line_id) FROM oee_daily
UNION ALL SELECT 'quality_daily', count(*), count(DISTINCT line_id) FROM quality_kpis
UNION ALL SELECT 'maintenance', count(*), count(DISTINCT line_id) FROM maintenance_summary
UNION ALL SELECT 'production', count(*), count(DISTINCT line_id) FROM production_attainment
UNION ALL SELECT 'downtime', count(*), count(DISTINCT line_id) FROM downtime_breakdown
UNION ALL SELECT 'quality_scores', count(*), 0 FROM domain_scores
