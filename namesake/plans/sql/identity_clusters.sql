WITH RECURSIVE edges AS MATERIALIZED (
    SELECT DISTINCT a.agent_id AS origin, b.agent_id AS member FROM linked_pairs a JOIN linked_pairs b USING (orcid_id)
), reach AS (
    SELECT origin, member FROM edges
    UNION
    SELECT reach.origin, edges.member FROM reach JOIN edges ON edges.origin = reach.member
)
SELECT
    origin AS agent_id,
    min(member) AS cluster_id,
    count(DISTINCT member) AS agent_count,
    count(DISTINCT orcid_id) AS identity_count
FROM reach JOIN linked_pairs p ON p.agent_id = member
GROUP BY origin
