WITH RECURSIVE merges AS MATERIALIZED (
    SELECT orcid_id, merged_into FROM merge_registry_updates WHERE profile_state = 'merged'
), walks AS (
    SELECT orcid_id, merged_into AS reached, [orcid_id] AS visited FROM merges
    UNION ALL
    SELECT walks.orcid_id, merged_into, list_append(visited, reached)
    FROM walks JOIN merges ON merges.orcid_id = reached
    WHERE NOT list_contains(visited, reached)
), endings AS (
    SELECT walks.orcid_id, coalesce(profile_state, 'missing') AS ending, reached, len(visited)::INTEGER AS hops
    FROM walks LEFT JOIN merge_registry_updates states ON states.orcid_id = reached
    WHERE profile_state IS DISTINCT FROM 'merged'
)
SELECT orcid_id, coalesce(ending, 'cycle') AS outcome, reached AS final_orcid_id, hops
FROM merges LEFT JOIN endings USING (orcid_id)
