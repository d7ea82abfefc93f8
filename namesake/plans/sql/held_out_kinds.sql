-- The agents that the classifier of kinds is tested on.
SELECT agent_id, last(agent_kind ORDER BY reviewed_at, review_id) AS true_kind
FROM agent_reviews JOIN agents USING (agent_id)
WHERE agent_kind IN ('person', 'team', 'organisation', 'placeholder')
GROUP BY agent_id
HAVING min(reviewed_at) >= TIMESTAMPTZ '2025-05-01 00:00:00+00'
