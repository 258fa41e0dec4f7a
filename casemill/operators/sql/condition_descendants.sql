SELECT * EXCLUDE (domain_id) FROM standard_hierarchy WHERE domain_id = 'Condition'
