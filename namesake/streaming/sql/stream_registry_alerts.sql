SELECT update_id, orcid_id, count(DISTINCT agent_id) AS agent_count, min(agent_id) AS first_agent_id
FROM (
    SELECT
        update_id,
        orcid_id,
        unnest(list_concat([concat_ws(' ', given_names, family_names), credit_name], other_names)) AS name
    FROM registry_updates
    WHERE change_kind = 'upsert'
) JOIN kept_agents ON lower(searched_name) = lower(name)
WHERE searched_name <> '' AND agent_id NOT IN (SELECT agent_id FROM link_names)
GROUP BY update_id, orcid_id
