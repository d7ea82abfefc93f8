SELECT *, coalesce(lower(first_name) IN ('university', 'institute', 'college', 'research'), false) AS is_rejected
FROM agents
