SELECT
    agent_id,
    formatted[1] AS first_name,
    formatted[2] AS middle_name,
    formatted[3] AS last_name
FROM (
    SELECT agent_id, [
        if(entry IS NULL, NULL, coalesce(array_to_string([
            upper(word[1]) || lower(word[2:])
            FOR word IN regexp_extract_all(trim(entry, ' "'''), '[^\pZ\t-\r\x{85}]+')
        ], ' '), ''))
        FOR entry IN [first_name, middle_name, last_name]
    ] AS formatted
    FROM agents
)
