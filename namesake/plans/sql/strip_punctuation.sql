SELECT
    agent_id,
    regexp_replace(first_name, '[^A-Za-z0-9_ \t-\r]', '', 'g') AS first_name,
    regexp_replace(middle_name, '[^A-Za-z0-9_ \t-\r]', '', 'g') AS middle_name,
    regexp_replace(last_name, '[^A-Za-z0-9_ \t-\r]', '', 'g') AS last_name,
    title
FROM agents
