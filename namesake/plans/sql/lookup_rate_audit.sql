SELECT
    to_timestamp(epoch_us(fetched_at) // 3600000000 * 3600) AS hour_start,
    count(*) AS call_count,
    max(call_load) AS peak_load,
    count(*) FILTER (WHERE call_load > 24) AS excess_calls,
    count(*) FILTER (WHERE error_code = '429') AS throttled_calls,
    count(*) FILTER (WHERE error_code = '429' AND call_load > 24) AS throttled_excess_calls
FROM (
    SELECT *, count(*) OVER (ORDER BY epoch_us(fetched_at) RANGE BETWEEN 999999 PRECEDING AND CURRENT ROW) AS call_load
    FROM (SELECT DISTINCT response_id, fetched_at, error_code FROM responses)
)
GROUP BY hour_start
