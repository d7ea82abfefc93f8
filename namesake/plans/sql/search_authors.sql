WITH holders_of_all AS (
    SELECT agent_id, id
    FROM (SELECT *, count(*) OVER (PARTITION BY agent_id) AS wanted FROM agent_tokens) JOIN author_tokens USING (token)
    GROUP BY agent_id, id, wanted
    HAVING count(*) = wanted
)
SELECT
    agent_id,
    (row_number() OVER (PARTITION BY agent_id ORDER BY works_count DESC NULLS LAST, id))::INTEGER AS hit_rank,
    id AS author_id,
    display_name,
    works_count
FROM holders_of_all JOIN (SELECT DISTINCT * FROM authors) USING (id)
QUALIFY hit_rank <= 25
