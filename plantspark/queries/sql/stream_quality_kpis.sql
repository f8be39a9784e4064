SELECT * FROM quality_kpis
