SELECT *, (row_number() OVER (ORDER BY agent_id) - 1) // 1000 * 1000 AS page_offset FROM eligible_agents
