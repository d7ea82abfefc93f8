SELECT
    agent_id,
    CASE reject_reason
        WHEN 'title' THEN 'Failed_Filtered_FirstNameTitles'
        WHEN 'team' THEN 'Failed_Filtered_CollectorTeams'
        WHEN 'institution' THEN 'Failed_Filtered_Institutions'
        WHEN 'short_name' THEN 'Failed_Filtered_Short_Names'
    END AS output_name,
    first_name,
    coalesce(middle_name, '') AS middle_name,
    last_name,
    coalesce(title, '') AS title
FROM clean_names
WHERE reject_reason IS NOT NULL
