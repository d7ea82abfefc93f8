SELECT
    response_id,
    (place - 1)::INTEGER AS hit_pos,
    agent_id,
    json_extract_string(hit, '$."orcid-id"') AS orcid_id,
    json_extract_string(hit, '$."given-names"') AS given_names,
    json_extract_string(hit, '$."family-names"') AS family_names,
    json_extract_string(hit, '$."credit-name"') AS credit_name,
    from_json(json_extract(hit, '$."other-name"'), '["VARCHAR"]') AS other_names,
    from_json(json_extract(hit, '$.email'), '["VARCHAR"]') AS email
FROM (
    SELECT response_id, agent_id, unnest(hits) AS hit, generate_subscripts(hits, 1) AS place
    FROM calls
    WHERE status = 'ok'
)
