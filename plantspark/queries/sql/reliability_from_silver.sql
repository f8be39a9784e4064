SELECT * EXCLUDE (valid_only) FROM reliability_by_scope WHERE NOT valid_only
