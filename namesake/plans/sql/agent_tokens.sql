SELECT DISTINCT agent_id, unnest(regexp_extract_all(lower(searched_name), '\pL{2,}')) AS token FROM kept_agents
