-- The rows that a review sample is drawn from.
SELECT agent_id, hit_pos, orcid_id, match_confidence, coalesce(match_confidence // 10 * 10, 0) AS score_band
FROM match_candidates
WHERE orcid_id IS NOT NULL
