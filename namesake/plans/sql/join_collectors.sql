SELECT
    agent_id,
    count(collector_row_id) AS collector_rows,
    count(*) AS joined_rows,
    count(DISTINCT collecting_event_id) AS event_count
FROM agents LEFT JOIN collectors USING (agent_id)
GROUP BY agent_id
