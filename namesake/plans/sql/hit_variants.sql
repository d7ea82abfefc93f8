-- The names of each hit. The lower place wins a tie.
SELECT
    *,
    CASE place
        WHEN 1 THEN 'full_name'
        WHEN 2 THEN 'credit_names'
        ELSE 'other_names_' || (place - 3)
    END AS source_field
FROM (
    SELECT response_id, agent_id, hit_pos, orcid_id, unnest(listed) AS name, generate_subscripts(listed, 1) AS place
    FROM (
        SELECT *, list_concat([concat_ws(' ', given_names, family_names), credit_name], other_names) AS listed
        FROM parse_candidates
    )
)
WHERE name <> '' OR (name = '' AND place <= 2)
