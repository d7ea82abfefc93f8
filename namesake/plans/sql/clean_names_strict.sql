SELECT
    agent_id,
    CASE
        WHEN lower(given) IN (SELECT word FROM titles) THEN 'title'
        WHEN first_name LIKE '%&%' OR lower(first_name) LIKE '% and %' THEN 'team'
        WHEN list_has_any(
            regexp_split_to_array(lower(given), '[ \t-\r]'), ['university', 'institute', 'college', 'research']
        ) THEN 'institution'
        WHEN length(given) = 1 OR length(surname) = 1 THEN 'short_name'
    END AS reject_reason,
    regexp_replace(
        concat_ws(' ', given, nullif(middle, ''), surname), '^[ \t-\r]+|[ \t-\r]+$', '', 'g'
    ) AS searched_name
FROM (
    SELECT
        agent_id,
        first_name,
        regexp_replace(first_name, '[^\pL\pM\pN_ \t-\r]', '', 'g') AS given,
        regexp_replace(middle_name, '[^\pL\pM\pN_ \t-\r]', '', 'g') AS middle,
        regexp_replace(last_name, '[^\pL\pM\pN_ \t-\r]', '', 'g') AS surname
    FROM eligible_agents
    WHERE agent_id IN (SELECT agent_id FROM collectors)
)
