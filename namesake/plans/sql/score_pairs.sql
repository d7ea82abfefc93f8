SELECT query_id, choice_pos, plain_score(query_name, choice) AS score FROM choice_pairs
