SELECT
    page_offset,
    min(agent_id) AS first_agent_id,
    max(agent_id) AS last_agent_id,
    count(DISTINCT agent_id) AS agent_count,
    count(reject_reason) AS reject_count,
    count(match_confidence) AS match_count
FROM page_agents JOIN clean_names USING (agent_id) LEFT JOIN link_names USING (agent_id)
GROUP BY page_offset
