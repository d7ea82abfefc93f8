SELECT
    edit_id,
    agent_id,
    CASE
        WHEN eligible IS NOT TRUE THEN 'ineligible'
        WHEN lower(stripped[1]) IN (SELECT word FROM titles) THEN 'title'
        WHEN lower(stripped[1]) = ' and ' THEN 'team'
        WHEN lower(stripped[1]) IN ('university', 'institute', 'college', 'research') THEN 'institution'
        WHEN length(stripped[1]) = 1 OR length(stripped[3]) = 1 THEN 'short_name'
        ELSE 'lookup'
    END AS route,
    CASE WHEN eligible THEN regexp_replace(
        concat_ws(' ', stripped[1], nullif(stripped[2], ''), stripped[3]), '^[ \t-\r]+|[ \t-\r]+$', '', 'g'
    ) END AS searched_name
FROM (
    SELECT DISTINCT
        edit_id,
        agent_id,
        NOT regexp_matches(first_name || last_name, '[0-9]')
            AND trim(first_name, ' ') <> ''
            AND lower(rtrim(first_name, ' ')) NOT IN (SELECT word FROM titles) AS eligible,
        [regexp_replace(name, '[^A-Za-z0-9_ \t-\r]', '', 'g')
            FOR name IN [first_name, middle_name, last_name]] AS stripped
    FROM agent_edits
    WHERE change_kind = 'upsert'
)
