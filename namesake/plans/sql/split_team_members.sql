WITH words AS (
    SELECT agent_id, last_name, unnest(listed) AS word, generate_subscripts(listed, 1) AS place
    FROM (SELECT *, regexp_extract_all(replace(first_name, '&', ' and '), '[^ \t-\r]+') AS listed FROM agents)
), runs AS (
    SELECT *, count_if(lower(word) = 'and') OVER (PARTITION BY agent_id ORDER BY place) AS run
    FROM words
    QUALIFY bool_or(lower(word) = 'and') OVER (PARTITION BY agent_id)
)
SELECT
    agent_id,
    (row_number() OVER (PARTITION BY agent_id ORDER BY run) - 1)::INTEGER AS member_pos,
    string_agg(word, ' ' ORDER BY place) AS member_name,
    (count(*) OVER (PARTITION BY agent_id))::INTEGER AS member_count,
    last_name
FROM runs
WHERE lower(word) <> 'and'
GROUP BY agent_id, last_name, run
