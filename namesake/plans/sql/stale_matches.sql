SELECT
    p.agent_id,
    p.orcid_id,
    coalesce(profile_state, 'missing') AS problem,
    final_orcid_id AS replacement_orcid_id,
    successor.agent_id IS NOT NULL AS already_linked
FROM linked_pairs p
LEFT JOIN merge_registry_updates states ON states.orcid_id = p.orcid_id
LEFT JOIN resolve_merged_profiles chains ON chains.orcid_id = p.orcid_id AND outcome = 'active'
LEFT JOIN linked_pairs successor ON successor.agent_id = p.agent_id AND successor.orcid_id = final_orcid_id
WHERE profile_state IS DISTINCT FROM 'active'
