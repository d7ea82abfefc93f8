-- The pairs that the match model gives a probability.
SELECT agent_id, orcid_id
FROM (SELECT agent_id, orcid_id FROM match_candidates UNION SELECT agent_id, orcid_id FROM match_reviews)
JOIN kept_agents USING (agent_id)
JOIN registry USING (orcid_id)
