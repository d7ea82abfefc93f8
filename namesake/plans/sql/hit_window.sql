SELECT * FROM ranked_profiles WHERE hit_rank BETWEEN 5 AND 10
