SELECT DISTINCT a.* FROM eligible_agents a LEFT JOIN collectors USING (agent_id)
