SELECT
    to_timestamp(epoch_us(fetched_at) // 3600000000 * 3600) AS hour_start,
    count(*) AS call_count,
    count(*) FILTER (WHERE status = 'ok') AS ok_count,
    count(*) FILTER (WHERE status = 'no_hits') AS no_hits_count,
    count(*) FILTER (WHERE status = 'http_error') AS http_error_count,
    count(*) FILTER (WHERE status = 'unknown_error') AS unknown_error_count,
    (http_error_count + unknown_error_count) / call_count AS failure_share
FROM calls
GROUP BY hour_start
