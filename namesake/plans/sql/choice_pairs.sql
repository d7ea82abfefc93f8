SELECT query_id, query_name, (generate_subscripts(choices, 1) - 1)::INTEGER AS choice_pos, unnest(choices) AS choice
FROM name_choices
