SELECT * EXCLUDE (response_id)
FROM all_scored_hits
WHERE response_id IN (SELECT response_id FROM calls WHERE recency = 1)
