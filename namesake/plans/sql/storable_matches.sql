SELECT * EXCLUDE (response_id)
FROM run_matches
WHERE length(full_name) <= 255 AND length(target_name) <= 255 AND coalesce(length(orcid_id), 0) <= 255
