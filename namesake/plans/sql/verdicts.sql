SELECT agent_id, orcid_id, is_same
FROM match_reviews
WHERE is_same IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY agent_id, orcid_id ORDER BY reviewed_at DESC, review_id DESC) = 1
