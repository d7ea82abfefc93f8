SELECT
    outcome,
    count(*) AS agent_count,
    count(*) / (SELECT count(*) FROM agents) AS agent_share,
    sum(c.collector_rows)::BIGINT AS collector_rows,
    sum(c.collector_rows) / (SELECT nullif(sum(j.collector_rows), 0) FROM join_collectors j) AS collector_share
FROM agent_outcomes JOIN join_collectors c USING (agent_id)
GROUP BY outcome
