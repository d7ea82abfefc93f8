SELECT
    agent_id,
    CASE
        WHEN searched_name IS NULL THEN 'ineligible'
        WHEN failure_point IS NOT NULL THEN failure_point
        WHEN max(match_confidence) >= 70 THEN 'matched'
        WHEN max(match_confidence) >= 50 THEN 'near_miss'
        ELSE 'below_floor'
    END AS outcome,
    count(hit_pos)::INTEGER AS hit_count,
    max(match_confidence) AS best_confidence
FROM agents
LEFT JOIN clean_names USING (agent_id)
LEFT JOIN drop_log USING (agent_id)
LEFT JOIN match_candidates USING (agent_id)
GROUP BY agent_id, searched_name, failure_point
