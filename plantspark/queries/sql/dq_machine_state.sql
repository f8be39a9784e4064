SELECT * FROM domain_scores WHERE domain = 'machine_state'
