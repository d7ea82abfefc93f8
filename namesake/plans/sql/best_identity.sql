SELECT
    agent_id,
    orcid_id,
    match_confidence,
    count(*) OVER (PARTITION BY agent_id) AS identity_count,
    match_confidence - lead(match_confidence) OVER (PARTITION BY agent_id ORDER BY choice_rank) AS margin,
    margin IS DISTINCT FROM 0 AS is_clear
FROM linked_pairs
QUALIFY choice_rank = 1
