SELECT
    agent_id,
    searched_name,
    coalesce(arg_min(status, recency), 'not_searched') AS reason,
    coalesce(min(recency) FILTER (WHERE status IN ('ok', 'no_hits')) - 1, count(response_id)) AS failure_streak,
    max(fetched_at) AS last_tried_at,
    max(fetched_at) FILTER (WHERE status IN ('ok', 'no_hits')) AS last_answered_at
FROM kept_agents LEFT JOIN calls USING (agent_id)
GROUP BY agent_id, searched_name
HAVING reason NOT IN ('ok', 'no_hits')
