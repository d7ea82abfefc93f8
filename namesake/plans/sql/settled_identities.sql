WITH successors AS (
    SELECT orcid_id, orcid_id AS valid_id FROM merge_registry_updates WHERE profile_state = 'active'
    UNION ALL
    SELECT orcid_id, final_orcid_id FROM resolve_merged_profiles WHERE outcome = 'active'
), contenders AS (
    SELECT
        agent_id,
        valid_id,
        if(bool_or(is_same), 'curator', 'score') AS basis,
        max(match_confidence) AS score
    FROM linked_pairs
    FULL JOIN verdicts USING (agent_id, orcid_id)
    JOIN successors USING (orcid_id)
    JOIN agents USING (agent_id)
    GROUP BY agent_id, valid_id
    HAVING bool_or(is_same) IS NOT FALSE
), leaders AS (
    SELECT * FROM contenders
    QUALIFY rank() OVER (PARTITION BY agent_id ORDER BY basis, if(basis = 'score', score, 0) DESC) = 1
)
SELECT
    agent_id,
    min(valid_id) AS orcid_id,
    basis,
    first(score ORDER BY valid_id) AS match_confidence,
    count(*) = 1 AS is_clear
FROM leaders
GROUP BY agent_id, basis
