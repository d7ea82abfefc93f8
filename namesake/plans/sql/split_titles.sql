SELECT *, coalesce(lower(first_name) IN (SELECT word FROM titles), false) AS is_rejected FROM strip_punctuation
