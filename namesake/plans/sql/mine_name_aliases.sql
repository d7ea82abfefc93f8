WITH listed AS (
    SELECT DISTINCT list_sort([lower(trim(nickname, ' ')), lower(trim(given_name, ' '))]) AS both_names FROM nicknames
), spellings AS (
    SELECT lower(trim(first_name, ' ')) AS alias_name, lower(trim(given_names, ' ')) AS given_name, is_same
    FROM judged_pairs JOIN agents USING (agent_id) JOIN registry USING (orcid_id)
)
SELECT
    alias_name,
    given_name,
    count(*) AS pair_count,
    count(*) FILTER (WHERE is_same) AS same_count,
    count(both_names) > 0 AS is_listed
FROM spellings LEFT JOIN listed ON both_names = list_sort([alias_name, given_name])
WHERE alias_name <> given_name AND regexp_full_match(alias_name, '\pL{3,}') AND regexp_full_match(given_name, '\pL{3,}')
GROUP BY alias_name, given_name
HAVING same_count > 0
