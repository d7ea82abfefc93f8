SELECT *, coalesce(length(first_name) = 1 OR length(last_name) = 1, false) AS is_rejected FROM agents
