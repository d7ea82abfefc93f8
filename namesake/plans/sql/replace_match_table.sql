SELECT * EXCLUDE (hit_pos, load_no)
FROM storable_matches
WHERE load_no = 2
QUALIFY row_number() OVER (PARTITION BY agent_id, target_name ORDER BY hit_pos) = 1
