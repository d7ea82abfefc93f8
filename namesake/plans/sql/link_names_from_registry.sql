SELECT
    agent_id,
    searched_name AS full_name,
    name AS target_name,
    source_field AS best_match_source_field,
    orcid_id,
    match_confidence
FROM (
    SELECT *, plain_score(searched_name, name) AS match_confidence
    FROM search_registry JOIN kept_agents USING (agent_id) JOIN name_variants USING (orcid_id)
)
QUALIFY row_number() OVER (PARTITION BY agent_id, orcid_id ORDER BY match_confidence DESC, variant_pos) = 1
    AND match_confidence >= 70
