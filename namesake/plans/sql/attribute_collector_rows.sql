SELECT
    collector_row_id,
    agent_id,
    collecting_event_id,
    CASE WHEN is_clear THEN 'linked' WHEN NOT is_clear THEN 'ambiguous' ELSE 'unlinked' END AS link_state,
    if(is_clear, orcid_id, NULL) AS orcid_id,
    if(is_clear, match_confidence, NULL) AS match_confidence
FROM collectors LEFT JOIN best_identity USING (agent_id)
