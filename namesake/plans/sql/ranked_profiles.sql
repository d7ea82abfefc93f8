-- All profiles that hold an agent's probe, in order.
SELECT
    probes.agent_id,
    (row_number() OVER (PARTITION BY probes.agent_id ORDER BY count(*) DESC, holder.orcid_id))::INTEGER AS hit_rank,
    holder.orcid_id,
    count(*)::INTEGER AS shared_tokens,
    holders AS found_count
FROM probes
JOIN profile_tokens holder ON holder.token = probes.token
JOIN profile_tokens theirs ON theirs.orcid_id = holder.orcid_id
JOIN agent_tokens ours ON ours.agent_id = probes.agent_id AND ours.token = theirs.token
WHERE holders <= 1000
GROUP BY probes.agent_id, holder.orcid_id, holders
