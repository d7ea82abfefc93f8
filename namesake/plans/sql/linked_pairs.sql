-- Each distinct agent and identifier among the matches, ranked within the agent.
SELECT
    agent_id,
    orcid_id,
    full_name,
    max(m.match_confidence) AS match_confidence,
    row_number() OVER (PARTITION BY agent_id ORDER BY max(m.match_confidence) DESC, orcid_id) AS choice_rank
FROM link_names m
WHERE orcid_id IS NOT NULL
GROUP BY agent_id, orcid_id, full_name
