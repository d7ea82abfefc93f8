SELECT
    agent_id,
    orcid_id,
    CASE
        WHEN old_confidence = new_confidence THEN 'unchanged'
        WHEN old_confidence <> new_confidence THEN 'rescored'
        WHEN old_confidence IS NULL THEN 'added'
        ELSE 'removed'
    END AS change_kind,
    old_confidence,
    new_confidence
FROM (
    SELECT
        agent_id,
        orcid_id,
        max(match_confidence) FILTER (WHERE load_no = 1) AS old_confidence,
        max(match_confidence) FILTER (WHERE load_no = 2) AS new_confidence
    FROM run_matches
    WHERE orcid_id IS NOT NULL
    GROUP BY agent_id, orcid_id
)
