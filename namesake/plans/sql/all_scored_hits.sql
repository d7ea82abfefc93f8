-- The best name of every hit that a kept agent ever got.
SELECT * EXCLUDE (place)
FROM (
    SELECT
        response_id,
        agent_id,
        hit_pos,
        searched_name AS full_name,
        name AS target_name,
        source_field AS best_match_source_field,
        orcid_id,
        plain_score(searched_name, name) AS match_confidence,
        place
    FROM hit_variants JOIN kept_agents USING (agent_id)
)
QUALIFY row_number() OVER (PARTITION BY response_id, hit_pos ORDER BY match_confidence DESC, place) = 1
