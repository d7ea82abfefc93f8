SELECT
    catalogue_year,
    count(DISTINCT collecting_event_id) AS event_count,
    count(DISTINCT collecting_event_id) FILTER (WHERE all_clear) AS full_events,
    count(DISTINCT collecting_event_id) FILTER (WHERE some_clear AND NOT all_clear) AS partial_events,
    count(DISTINCT agent_id) AS agent_count,
    count(DISTINCT agent_id) FILTER (WHERE is_clear) AS identified_agents
FROM (
    SELECT
        *,
        coalesce(year(make_timestamp(epoch_us(min(created_at) OVER credits))), 0)::INTEGER AS catalogue_year,
        bool_and(coalesce(is_clear, false)) OVER credits AS all_clear,
        bool_or(is_clear) OVER credits AS some_clear
    FROM collectors LEFT JOIN best_identity USING (agent_id)
    WHERE collecting_event_id IS NOT NULL
    WINDOW credits AS (PARTITION BY collecting_event_id)
)
GROUP BY catalogue_year
