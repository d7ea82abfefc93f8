-- The verdicts on a kept agent and a listed profile, with the best score between their names.
SELECT agent_id, orcid_id, is_same, max(variant_score) AS score
FROM (
    SELECT *, plain_score(searched_name, name) AS variant_score
    FROM verdicts JOIN kept_agents USING (agent_id) JOIN name_variants USING (orcid_id)
)
GROUP BY agent_id, orcid_id, is_same
