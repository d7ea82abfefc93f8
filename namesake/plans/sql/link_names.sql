SELECT * EXCLUDE (hit_pos) FROM match_candidates WHERE match_confidence >= 70
