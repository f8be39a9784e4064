SELECT * FROM domain_scores WHERE domain = 'maintenance'
