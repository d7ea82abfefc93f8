SELECT
    agent_id,
    searched_name,
    coalesce(any_value(status), 'not_searched') AS status,
    coalesce(any_value(hit_count), 0) AS hit_count,
    count(match_confidence) AS match_count,
    max(match_confidence) AS best_confidence
FROM kept_agents
LEFT JOIN (SELECT * FROM lookup_status WHERE is_current) USING (agent_id)
LEFT JOIN link_names USING (agent_id)
GROUP BY agent_id, searched_name
