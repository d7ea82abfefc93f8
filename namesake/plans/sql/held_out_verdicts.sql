-- The verdicts that the match model is tested on.
SELECT agent_id, orcid_id, v.is_same
FROM verdicts v JOIN match_reviews USING (agent_id, orcid_id)
GROUP BY agent_id, orcid_id, v.is_same
HAVING min(reviewed_at) >= TIMESTAMPTZ '2025-05-01 00:00:00+00'
