SELECT DISTINCT orcid_id, unnest(regexp_extract_all(lower(name), '\pL{2,}')) AS token FROM name_variants
