WITH RECURSIVE addresses AS (
    SELECT orcid_id, lower(trim(family_names, ' ')) AS surname, lower(trim(unnest(email), ' ')) AS address FROM registry
), edges AS MATERIALIZED (
    SELECT DISTINCT a.orcid_id AS origin, b.orcid_id AS member
    FROM addresses a JOIN addresses b USING (surname, address)
    WHERE surname <> '' AND address <> ''
), reach AS (
    SELECT orcid_id AS origin, orcid_id AS member FROM registry
    UNION
    SELECT reach.origin, edges.member FROM reach JOIN edges ON edges.origin = reach.member
)
SELECT origin AS orcid_id, min(member) AS cluster_orcid_id, count(*) AS cluster_size FROM reach GROUP BY origin
