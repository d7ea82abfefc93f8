SELECT token, count(*) AS author_estimate
FROM author_tokens
GROUP BY token
HAVING count(*) >= 0.005 * (SELECT count(DISTINCT id) FROM authors)
