SELECT * EXCLUDE (best_score) FROM score_floor
