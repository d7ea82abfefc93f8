SELECT agent_id, response_id, status, orcid_id, match_confidence
FROM kept_agents JOIN lookup_status USING (agent_id) LEFT JOIN best_identity USING (agent_id)
WHERE is_current
