SELECT
    threshold,
    count(agent_id) AS hit_count,
    count(DISTINCT agent_id) AS agent_count,
    count(DISTINCT orcid_id) AS identity_count,
    count(DISTINCT agent_id) FILTER (WHERE identities >= 2) AS ambiguous_agents
FROM (
    SELECT *, count(DISTINCT orcid_id) OVER (PARTITION BY threshold, agent_id) AS identities
    FROM thresholds LEFT JOIN match_candidates ON match_confidence >= threshold
)
GROUP BY threshold
