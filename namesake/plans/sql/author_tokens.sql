SELECT DISTINCT id, unnest(regexp_extract_all(lower(display_name), '\pL{2,}')) AS token FROM authors
