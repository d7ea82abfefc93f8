SELECT
    agent_id,
    coalesce(hit_rank, 0) AS hit_rank,
    CASE WHEN holders IS NULL THEN 'no_hits' WHEN holders > 1000 THEN 'too_common' ELSE 'ok' END AS status,
    orcid_id,
    shared_tokens
FROM kept_agents
LEFT JOIN probes USING (agent_id)
LEFT JOIN (SELECT * FROM ranked_profiles WHERE hit_rank <= 6) USING (agent_id)
