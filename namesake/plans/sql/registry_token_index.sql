SELECT
    token,
    count(*) FILTER (WHERE usage = 'profile') AS profile_count,
    count(*) FILTER (WHERE usage = 'agent') AS agent_count,
    count(*) FILTER (WHERE usage = 'probe') AS probe_count,
    profile_count > 1000 AS is_too_common
FROM (
    SELECT token, 'profile' AS usage FROM profile_tokens
    UNION ALL SELECT token, 'agent' FROM agent_tokens
    UNION ALL SELECT token, 'probe' FROM probes
)
GROUP BY token
