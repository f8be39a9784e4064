SELECT * FROM domain_scores WHERE domain = 'sensor'
