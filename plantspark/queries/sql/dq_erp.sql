SELECT * FROM domain_scores WHERE domain = 'erp'
