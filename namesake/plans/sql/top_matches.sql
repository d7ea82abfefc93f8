SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, choice_pos))::INTEGER AS match_rank,
    choice_pos,
    choice,
    score
FROM score_pairs_weighted JOIN choice_pairs USING (query_id, choice_pos)
QUALIFY match_rank <= 3
