SELECT
    outcome || '_fuzzymatch' AS output_name,
    agent_id,
    full_name,
    coalesce(target_name, '') AS target_name,
    coalesce(best_match_source_field, '') AS best_match_source_field,
    coalesce(orcid_id, '') AS orcid_id,
    match_confidence
FROM split_matches
