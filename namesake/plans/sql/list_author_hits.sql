WITH entries AS (
    SELECT reply_id, unnest(results) AS entry, generate_subscripts(results, 1) AS place
    FROM (
        SELECT reply_id, json_extract(if(json_valid(body), body, NULL), '$.results[*]') AS results
        FROM author_replies
        WHERE status_code = 200
    )
)
SELECT
    reply_id,
    coalesce(place, 0)::INTEGER AS hit_rank,
    author_name,
    json_extract_string(entry, '$.id') AS author_id,
    json_extract_string(entry, '$.display_name') AS display_name,
    json_extract_string(entry, '$.works_count')::BIGINT AS works_count
FROM author_replies LEFT JOIN entries USING (reply_id)
