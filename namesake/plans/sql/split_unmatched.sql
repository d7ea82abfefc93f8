SELECT
    agent_id,
    hit_pos,
    cleaned_name AS full_name,
    if(score >= 50, variant, NULL) AS target_name,
    if(score >= 50, source_field, NULL) AS best_match_source_field,
    orcid_id,
    if(score >= 50, score, NULL) AS match_confidence,
    if(score >= 50, 'matched', 'unmatched') AS outcome
FROM (
    SELECT *, plain_score(cleaned_name, variant) AS score
    FROM (SELECT *, if(place = 1, trim(name, ' "'''), name) AS variant FROM current_variants)
    JOIN preview_names USING (agent_id)
)
QUALIFY row_number() OVER (PARTITION BY agent_id, hit_pos ORDER BY score DESC, place) = 1
