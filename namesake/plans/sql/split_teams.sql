SELECT *, coalesce(lower(first_name) IN ('&', ' and '), false) AS is_rejected FROM agents
