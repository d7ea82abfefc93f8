SELECT * EXCLUDE (hit_pos)
FROM storable_matches
QUALIFY row_number() OVER (PARTITION BY agent_id, target_name ORDER BY load_no, hit_pos) = 1
