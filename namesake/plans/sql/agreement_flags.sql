-- One row for each hit that the agreement weights are fitted to.
SELECT
    (nullif(lower(trim(last_name, ' ')), '') = lower(trim(family_names, ' '))) IS TRUE AS same_family,
    (nullif(lower(trim(first_name, ' '))[1], '') = lower(trim(given_names, ' '))[1]) IS TRUE AS same_initial,
    hit_pos = 0 AS is_first,
    (match_confidence >= 90) IS TRUE AS is_close
FROM match_candidates
JOIN parse_candidates USING (agent_id, hit_pos)
JOIN lookup_status USING (agent_id, response_id)
JOIN agents USING (agent_id)
WHERE is_current
