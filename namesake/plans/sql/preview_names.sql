SELECT
    agent_id,
    a.first_name,
    a.middle_name,
    a.last_name,
    trim(concat_ws(' ', replace(f.first_name, '&', 'and'), nullif(f.middle_name, ''), f.last_name), ' ') AS cleaned_name
FROM eligible_agents a JOIN format_names f USING (agent_id)
