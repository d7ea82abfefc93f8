WITH pauses AS (
    SELECT
        *,
        epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY agent_id ORDER BY recency DESC) AS pause
    FROM calls
), numbered AS (
    SELECT *, count(*) FILTER (WHERE pause > 1800000000) OVER (PARTITION BY agent_id ORDER BY recency DESC) AS number
    FROM pauses
)
SELECT
    agent_id,
    min(fetched_at) AS started_at,
    max(fetched_at) AS ended_at,
    count(*) AS call_count,
    count(*) FILTER (WHERE status IN ('http_error', 'unknown_error')) AS failure_count,
    arg_min(status, recency) AS last_status
FROM numbered
GROUP BY agent_id, number
