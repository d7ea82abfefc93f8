SELECT * FROM (
    SELECT
        agent_id,
        author_id,
        display_name,
        works_count,
        orcid_id,
        plain_score(searched_name, display_name) AS match_confidence
    FROM search_authors JOIN kept_agents USING (agent_id) JOIN validate_author_identifiers USING (author_id)
)
WHERE match_confidence >= 70
