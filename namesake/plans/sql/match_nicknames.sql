WITH expansions AS (
    SELECT
        agent_id,
        given_name,
        regexp_replace(
            concat_ws(' ', given_name, nullif(middle_name, ''), last_name), '^[ \t-\r]+|[ \t-\r]+$', '', 'g'
        ) AS expanded
    FROM kept_agents JOIN nicknames ON lower(trim(nickname, ' ')) = lower(trim(first_name, ' '))
    WHERE trim(nickname, ' ') <> '' AND given_name <> ''
), winners AS (
    SELECT *
    FROM (SELECT *, plain_score(expanded, name) AS score FROM expansions JOIN current_variants USING (agent_id))
    QUALIFY row_number() OVER (PARTITION BY agent_id, hit_pos ORDER BY score DESC, given_name) = 1
)
SELECT agent_id, hit_pos, m.orcid_id, given_name, score AS match_confidence, m.match_confidence AS plain_confidence
FROM winners JOIN match_candidates m USING (agent_id, hit_pos)
WHERE score >= 70 AND score > coalesce(m.match_confidence, 0)
