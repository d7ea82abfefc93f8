WITH profiles AS (
    SELECT orcid_id, [
        lower(regexp_replace(regexp_replace(side, '[^A-Za-z0-9_ \t-\r]', '', 'g'), '^[ \t-\r]+|[ \t-\r]+$', '', 'g'))
        FOR side IN [given_names, family_names]
    ] AS sides
    FROM registry
), initials AS (
    SELECT
        agent_id,
        lower(first_name) AS letter,
        lower(regexp_replace(last_name, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')) AS surname
    FROM clean_names
    WHERE reject_reason = 'short_name' AND regexp_full_match(first_name, '[A-Za-z]') AND length(surname) >= 2
)
SELECT agent_id, count(p.orcid_id) AS candidate_count, if(candidate_count = 1, min(p.orcid_id), NULL) AS orcid_id
FROM initials LEFT JOIN profiles p ON sides[2] = surname AND starts_with(sides[1], letter)
GROUP BY agent_id
