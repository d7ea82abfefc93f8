SELECT
    orcid_id,
    count(*) AS agent_count,
    count(DISTINCT full_name) AS name_count,
    first(agent_id ORDER BY match_confidence DESC, agent_id) AS best_agent_id,
    max(match_confidence) AS best_confidence,
    min(match_confidence) AS lowest_confidence
FROM linked_pairs
GROUP BY orcid_id
HAVING count(*) >= 2
