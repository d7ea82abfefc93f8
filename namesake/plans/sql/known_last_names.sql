-- What the registry screen would answer without any false positive.
SELECT
    agent_id,
    last_name,
    list_has_any(regexp_extract_all(lower(last_name), '\pL{2,}'), (SELECT list(token) FROM token_holders)) AS is_known
FROM kept_agents
