SELECT
    orcid_id,
    given_names,
    family_names,
    credit_name,
    other_names,
    email,
    min(fetched_at) OVER sightings AS first_seen,
    max(fetched_at) OVER sightings AS last_seen,
    count(DISTINCT response_id) OVER sightings AS response_count,
    count(DISTINCT agent_id) OVER sightings AS agent_count
FROM parse_candidates JOIN calls USING (response_id, agent_id)
WHERE orcid_id IS NOT NULL
WINDOW sightings AS (PARTITION BY orcid_id)
QUALIFY row_number() OVER (PARTITION BY orcid_id ORDER BY fetched_at DESC, response_id DESC, hit_pos) = 1
