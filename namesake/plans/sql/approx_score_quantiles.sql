WITH months AS (
    SELECT
        strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m') AS month_label,
        list(match_confidence ORDER BY match_confidence) AS scores
    FROM all_scored_hits JOIN calls USING (response_id)
    GROUP BY month_label
)
SELECT month_label, pct, len(scores) AS hit_count, scores[(pct * len(scores) + 99) // 100] AS score
FROM (SELECT *, unnest([5, 25, 50, 75, 95]) AS pct FROM months)
