SELECT edit_id, e.agent_id, response_id, epoch_us(fetched_at) - epoch_us(edited_at) AS lag_micros
FROM agent_edits e
LEFT JOIN responses r ON r.agent_id = e.agent_id
    AND epoch_us(fetched_at) BETWEEN epoch_us(edited_at) AND epoch_us(edited_at) + 3600000000
WHERE change_kind = 'upsert'
QUALIFY row_number() OVER (PARTITION BY edit_id ORDER BY fetched_at, response_id) = 1
