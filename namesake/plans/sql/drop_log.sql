SELECT agent_id, searched_name AS name, coalesce(reject_reason, status, 'not_searched') AS failure_point
FROM clean_names LEFT JOIN (SELECT * FROM lookup_status WHERE is_current) USING (agent_id)
WHERE failure_point <> 'ok'
