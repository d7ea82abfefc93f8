SELECT
    *,
    CASE
        WHEN agent_id IN (SELECT agent_id FROM split_titles WHERE is_rejected) THEN 'title'
        WHEN lower(first_name) = ' and ' THEN 'team'
        WHEN lower(first_name) IN ('university', 'institute', 'college', 'research') THEN 'institution'
        WHEN length(first_name) = 1 OR length(last_name) = 1 THEN 'short_name'
    END AS reject_reason,
    regexp_replace(
        concat_ws(' ', first_name, nullif(middle_name, ''), last_name), '^[ \t-\r]+|[ \t-\r]+$', '', 'g'
    ) AS searched_name
FROM strip_punctuation
WHERE agent_id IN (SELECT agent_id FROM eligible_agents)
