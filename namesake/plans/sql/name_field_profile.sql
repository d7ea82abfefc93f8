SELECT
    field_name,
    count(*) FILTER (WHERE entry IS NULL) AS null_count,
    count(*) FILTER (WHERE trim(entry, ' ') = '') AS blank_count,
    count(*) FILTER (WHERE regexp_matches(entry, '[0-9]')) AS digit_count,
    count(*) FILTER (WHERE strlen(entry) > length(entry)) AS non_ascii_count,
    count(*) FILTER (WHERE stripped <> entry) AS changed_count,
    count(*) FILTER (WHERE stripped = '' AND entry <> '') AS emptied_count,
    count(DISTINCT entry) AS distinct_count,
    max(length(entry))::INTEGER AS max_length
FROM (
    SELECT
        unnest(['first_name', 'middle_name', 'last_name']) AS field_name,
        unnest([a.first_name, a.middle_name, a.last_name]) AS entry,
        unnest([s.first_name, s.middle_name, s.last_name]) AS stripped
    FROM agents a JOIN strip_punctuation s USING (agent_id)
)
GROUP BY field_name
