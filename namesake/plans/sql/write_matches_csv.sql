SELECT * REPLACE (coalesce(orcid_id, '') AS orcid_id) FROM link_names
