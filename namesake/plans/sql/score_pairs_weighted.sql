WITH normalised AS (
    SELECT query_id, choice_pos, [
        trim(lower(regexp_replace(regexp_replace(side, '[\x{80}-\x{FF}]', '', 'g'), '[^\pL\pN_]', ' ', 'g')), ' ')
        FOR side IN [coalesce(query_name, ''), coalesce(choice, '')]
    ] AS sides
    FROM choice_pairs
), prepared AS (
    SELECT
        *,
        [list_sort(regexp_extract_all(side, '[^ ]+')) FOR side IN sides] AS words,
        list_sort(list_intersect(words[1], words[2])) AS shared,
        greatest(length(sides[1]), length(sides[2])) AS longest,
        least(length(sides[1]), length(sides[2])) AS shortest,
        longest >= 1.5 * shortest AS partly,
        CASE WHEN NOT partly THEN 1 WHEN longest > 8 * shortest THEN 0.6 ELSE 0.9 END::DOUBLE AS part_weight
    FROM normalised
), with_rests AS (
    SELECT *, [
        list_concat(shared, list_sort(list_distinct([word FOR word IN side IF NOT list_contains(shared, word)])))
        FOR side IN words
    ] AS rests
    FROM prepared
), comparisons AS (
    SELECT query_id, choice_pos, sides, false AS partly, 1::DOUBLE AS word_weight, 1::DOUBLE AS part_weight
    FROM prepared
    UNION ALL
    SELECT query_id, choice_pos, sides, partly, 1, part_weight FROM prepared
    UNION ALL
    SELECT query_id, choice_pos, [array_to_string(side, ' ') FOR side IN compared], partly, 0.95, part_weight
    FROM (SELECT *, unnest([words, [shared, rests[1]], [shared, rests[2]], rests]) AS compared FROM with_rests)
), parts AS (
    SELECT *, unnest(if(
        partly,
        [longer[skipped + 1:skipped + length(shorter)] FOR skipped IN range(length(longer) - length(shorter) + 1)],
        [longer]
    )) AS piece
    FROM (
        SELECT
            *,
            if(length(sides[1]) <= length(sides[2]), sides[1], sides[2]) AS shorter,
            if(length(sides[1]) <= length(sides[2]), sides[2], sides[1]) AS longer
        FROM comparisons
        WHERE sides[1] <> '' AND sides[2] <> ''
    )
), scores AS (
    SELECT *, plain_score(shorter, piece) AS plain FROM (SELECT DISTINCT shorter, piece FROM parts)
)
SELECT query_id, choice_pos, round_even(coalesce(max(plain * word_weight * part_weight), 0), 0)::INTEGER AS score
FROM choice_pairs LEFT JOIN (SELECT * FROM parts JOIN scores USING (shorter, piece)) USING (query_id, choice_pos)
GROUP BY query_id, choice_pos
