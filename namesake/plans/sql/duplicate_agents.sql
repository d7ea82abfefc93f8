SELECT
    agent_id,
    name_key,
    count(*) OVER (PARTITION BY name_key) AS group_size,
    collector_rows,
    first_value(agent_id) OVER (PARTITION BY name_key ORDER BY collector_rows DESC, agent_id) AS survivor_agent_id
FROM (
    SELECT agent_id, array_to_string(list_sort(regexp_extract_all(lower(searched_name), '[^ \t-\r]+')), ' ') AS name_key
    FROM kept_agents
) JOIN join_collectors USING (agent_id)
WHERE name_key <> ''
QUALIFY group_size >= 2
