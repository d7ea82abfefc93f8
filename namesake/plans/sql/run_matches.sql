-- The matches of the earlier run (load 1), which knew only the responses before April, and of the current one (load 2).
SELECT *
FROM all_scored_hits JOIN (
    SELECT response_id, load_no
    FROM (SELECT *, unnest([1, 2]) AS load_no FROM calls)
    WHERE load_no = 2 OR fetched_at < TIMESTAMPTZ '2025-04-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY load_no, agent_id ORDER BY recency) = 1
) USING (response_id)
WHERE match_confidence >= 70
