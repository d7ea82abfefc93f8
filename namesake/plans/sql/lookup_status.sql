SELECT
    response_id,
    agent_id,
    status,
    error_code,
    if(status = 'ok', len(hits), 0)::INTEGER AS hit_count,
    recency = 1 AS is_current
FROM calls
