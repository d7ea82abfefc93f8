SELECT orcid_id, concat_ws(' ', given_names, family_names) AS name FROM registry
