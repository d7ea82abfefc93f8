SELECT response_id, hit_pos, * EXCLUDE (response_id, hit_pos) FROM all_scored_hits WHERE match_confidence >= 70
