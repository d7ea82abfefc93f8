WITH deciding AS (
    SELECT * FROM registry_updates
    WHERE change_kind IN ('upsert', 'deactivate', 'merge')
    QUALIFY row_number() OVER (PARTITION BY orcid_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT
    orcid_id, 'active' AS profile_state, NULL::VARCHAR AS merged_into,
    given_names, family_names, credit_name, other_names, email
FROM registry
WHERE orcid_id NOT IN (SELECT orcid_id FROM deciding)
UNION ALL
SELECT orcid_id, 'active', NULL, given_names, family_names, credit_name, other_names, email
FROM deciding
WHERE change_kind = 'upsert'
UNION ALL
SELECT orcid_id, 'deactivated', NULL, NULL, NULL, NULL, NULL, NULL FROM deciding WHERE change_kind = 'deactivate'
UNION ALL
SELECT orcid_id, 'merged', merged_into, NULL, NULL, NULL, NULL, NULL FROM deciding WHERE change_kind = 'merge'
