SELECT author_id, status, if(status IN ('listed', 'unlisted'), bare, NULL) AS orcid_id
FROM (
    SELECT
        id AS author_id,
        CASE
            WHEN coalesce(trim(orcid, ' '), '') = '' THEN 'absent'
            WHEN NOT regexp_full_match(bare, '([0-9]{4}-){3}[0-9]{3}[0-9X]') THEN 'bad_form'
            WHEN list_sum([
                (strpos('0123456789X', digit) - 1) * (1 << (16 - place))
                FOR digit, place IN string_split(replace(bare, '-', ''), '')
            ]) % 11 <> 1 THEN 'bad_check'
            WHEN bare IN (SELECT r.orcid_id FROM registry r) THEN 'listed'
            ELSE 'unlisted'
        END AS status,
        bare
    FROM (SELECT DISTINCT id, orcid, upper(trim(string_split(orcid, '/')[-1], ' ')) AS bare FROM authors)
)
