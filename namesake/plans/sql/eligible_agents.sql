SELECT agent_id, first_name, middle_name, last_name, title
FROM agents
WHERE NOT regexp_matches(first_name, '[0-9]')
    AND NOT regexp_matches(last_name, '[0-9]')
    AND trim(first_name, ' ') <> ''
    AND lower(rtrim(first_name, ' ')) NOT IN (SELECT word FROM titles)
