WITH terms AS (
    SELECT agent_id, hit_pos, token, bool_or(is_ours) AS ours, bool_or(NOT is_ours) AS theirs
    FROM (
        SELECT agent_id, hit_pos, token, true AS is_ours FROM match_candidates JOIN agent_tokens USING (agent_id)
        UNION ALL
        SELECT agent_id, hit_pos, unnest(regexp_extract_all(lower(name), '\pL{2,}')), false FROM current_variants
    )
    GROUP BY agent_id, hit_pos, token
), weighted AS (
    SELECT *, pow(1 + ln((1 + (SELECT count(*) FROM registry)) / (1 + coalesce(holders, 0))), 2) AS square
    FROM terms LEFT JOIN token_holders USING (token)
)
SELECT
    agent_id,
    hit_pos,
    orcid_id,
    (count(*) FILTER (WHERE ours AND theirs))::INTEGER AS shared_tokens,
    coalesce(
        sum(square) FILTER (WHERE ours AND theirs)
            / sqrt(sum(square) FILTER (WHERE ours) * sum(square) FILTER (WHERE theirs)),
        0
    ) AS similarity
FROM match_candidates LEFT JOIN weighted USING (agent_id, hit_pos)
GROUP BY agent_id, hit_pos, orcid_id
