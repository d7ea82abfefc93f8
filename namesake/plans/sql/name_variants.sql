SELECT
    orcid_id,
    (row_number() OVER (PARTITION BY orcid_id ORDER BY place) - 1)::INTEGER AS variant_pos,
    CASE place
        WHEN 1 THEN 'full_name'
        WHEN 2 THEN 'credit_names'
        ELSE 'other_names_' || (place - 3)
    END AS source_field,
    name
FROM (
    SELECT orcid_id, unnest(listed) AS name, generate_subscripts(listed, 1) AS place
    FROM (
        SELECT orcid_id, list_concat([concat_ws(' ', given_names, family_names), credit_name], other_names) AS listed
        FROM registry
    )
)
WHERE name <> '' OR (name = '' AND place <= 2)
