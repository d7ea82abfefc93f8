SELECT * EXCLUDE (reject_reason) FROM clean_names WHERE reject_reason IS NULL
