SELECT * FROM reliability_kpis
