WITH hits AS (
    SELECT 'recorded' AS search_kind, agent_id, orcid_id, hit_pos + 1 AS hit_rank FROM match_candidates
    UNION ALL
    SELECT 'table', agent_id, orcid_id, hit_rank FROM search_registry
), finds AS (
    SELECT DISTINCT search_kind, agent_id, orcid_id, unnest(range(hit_rank, 7)) AS hit_limit
    FROM hits JOIN judged_pairs USING (agent_id, orcid_id)
    WHERE is_same
), limits AS (
    SELECT *, unnest(range(1, 7)) AS hit_limit, (SELECT count(*) FROM judged_pairs WHERE is_same) AS confirmed_pairs
    FROM (SELECT unnest(['recorded', 'table']) AS search_kind)
)
SELECT
    search_kind,
    hit_limit::INTEGER AS hit_limit,
    confirmed_pairs,
    count(agent_id) AS found_pairs,
    count(agent_id) / nullif(confirmed_pairs, 0) AS recall
FROM limits LEFT JOIN finds USING (search_kind, hit_limit)
GROUP BY search_kind, hit_limit, confirmed_pairs
