SELECT
    hit_pos,
    if(starts_with(best_match_source_field, 'other_names'), 'other_names', coalesce(best_match_source_field, 'none'))
        AS source_kind,
    count(*) AS hit_count,
    count(*) FILTER (WHERE match_confidence >= 70) AS passed_count,
    count(*) FILTER (WHERE match_confidence = 100) AS perfect_count,
    avg(match_confidence) AS mean_confidence
FROM match_candidates
GROUP BY hit_pos, source_kind
