WITH ours AS (
    SELECT DISTINCT searched_name FROM kept_agents WHERE searched_name <> ''
), theirs AS (
    -- DuckDB's edit distance counts bytes, and searched names are ASCII without question marks.
    SELECT DISTINCT name, regexp_replace(name, '[^\x00-\x7F]', '?', 'g') AS bytes FROM name_variants
), plausible AS MATERIALIZED (
    -- The edit distance is never more than the insertions and deletions that the score counts.
    SELECT searched_name, name
    FROM ours JOIN theirs ON length(name) BETWEEN 0.8 * length(searched_name) AND 1.25 * length(searched_name)
    WHERE levenshtein(searched_name, bytes) <= 0.11 * length(searched_name || bytes)
), scored AS (
    SELECT *, plain_score(searched_name, name) AS score FROM plausible
)
SELECT
    agent_id,
    first(v.orcid_id ORDER BY score DESC, v.orcid_id) AS orcid_id,
    max(score) AS match_confidence,
    count(DISTINCT v.orcid_id) AS profile_count
FROM kept_agents JOIN scored USING (searched_name) JOIN name_variants v USING (name)
WHERE score >= 90
GROUP BY agent_id
