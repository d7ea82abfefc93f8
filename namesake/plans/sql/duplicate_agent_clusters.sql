WITH RECURSIVE spellings AS (
    SELECT
        agent_id,
        lower(searched_name) AS name,
        lower(regexp_replace(last_name, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')) AS surname
    FROM kept_agents
), relatives AS MATERIALIZED (
    SELECT a.agent_id AS origin, b.agent_id AS member, a.name AS ours, b.name AS theirs
    FROM spellings a JOIN spellings b USING (surname)
    WHERE surname <> ''
), edges AS MATERIALIZED (
    SELECT origin, member FROM relatives WHERE plain_score(ours, theirs) >= 90
), reach AS (
    SELECT agent_id AS origin, agent_id AS member FROM spellings
    UNION
    SELECT reach.origin, edges.member FROM reach JOIN edges ON edges.origin = reach.member
)
SELECT origin AS agent_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY origin
