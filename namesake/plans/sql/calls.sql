-- Each distinct response with its status and its raw hits. The types of values inside a hit are taken on trust.
SELECT
    response_id,
    agent_id,
    fetched_at,
    error_code,
    json_extract(reply, '$."expanded-result"[*]') AS hits,
    CASE
        WHEN error_code = 'unknown_error' THEN 'unknown_error'
        WHEN error_code IS NOT NULL THEN 'http_error'
        WHEN json_type(reply) IS DISTINCT FROM 'OBJECT' THEN 'unknown_error'
        WHEN len(hits) > 0 THEN 'ok'
        ELSE 'no_hits'
    END AS status,
    row_number() OVER (PARTITION BY agent_id ORDER BY fetched_at DESC, response_id DESC) AS recency
FROM (SELECT DISTINCT *, if(json_valid(body), body, NULL) AS reply FROM responses)
