WITH deciding AS (
    SELECT * FROM agent_edits
    WHERE change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT agent_id, first_name, middle_name, last_name, title, edit_id AS last_edit_id
FROM deciding
WHERE change_kind = 'upsert'
UNION ALL
SELECT agent_id, first_name, middle_name, last_name, title, NULL
FROM agents
WHERE agent_id NOT IN (SELECT agent_id FROM deciding)
