SELECT
    agent_id,
    hit_pos,
    full_name,
    if(b.match_confidence >= 50, target_name, NULL) AS target_name,
    if(b.match_confidence >= 50, best_match_source_field, NULL) AS best_match_source_field,
    orcid_id,
    if(b.match_confidence >= 50, b.match_confidence, NULL) AS match_confidence,
    b.match_confidence AS best_score
FROM best_variant b
