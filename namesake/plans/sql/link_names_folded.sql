WITH folded AS (
    SELECT *, sides[1] AS ours, sides[2] AS theirs
    FROM (
        SELECT *, [
            trim(regexp_replace(
                lower(regexp_replace(strip_accents(side), '[^\pL\pN\pZ\t-\r\x{85}]', '', 'g')), '[^\pL\pN]+', ' ', 'g'
            ), ' ')
            FOR side IN [searched_name, name]
        ] AS sides
        FROM current_variants JOIN clean_names_strict USING (agent_id)
        WHERE reject_reason IS NULL
    )
)
SELECT agent_id, hit_pos, orcid_id, name AS target_name, source_field AS best_match_source_field, match_confidence
FROM (SELECT *, plain_score(ours, theirs) AS match_confidence FROM folded WHERE ours <> '')
QUALIFY row_number() OVER (PARTITION BY agent_id, hit_pos ORDER BY match_confidence DESC, place) = 1
    AND match_confidence >= 70
