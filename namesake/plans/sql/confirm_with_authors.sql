SELECT
    agent_id,
    orcid_id,
    CASE
        WHEN count(author_id) = 0 THEN 'registry_only'
        WHEN count(full_name) = 0 THEN 'authors_only'
        ELSE 'both'
    END AS evidence,
    max(r.match_confidence) AS registry_confidence,
    max(a.match_confidence) AS author_confidence,
    count(author_id) AS author_count,
    sum(coalesce(works_count, 0))::BIGINT AS works_total
FROM linked_pairs r FULL JOIN (SELECT * FROM link_authors WHERE orcid_id IS NOT NULL) a USING (agent_id, orcid_id)
GROUP BY agent_id, orcid_id
