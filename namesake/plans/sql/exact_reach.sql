-- The exact figures that the monthly sketches estimate.
SELECT
    coalesce(utc_month, 'all') AS month_label,
    count(*) AS hit_count,
    count(DISTINCT orcid_id) AS identity_count,
    count(DISTINCT agent_id) AS agent_count
FROM (
    SELECT strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m') AS utc_month, orcid_id, agent_id
    FROM parse_candidates JOIN calls USING (response_id, agent_id)
)
GROUP BY ROLLUP (utc_month)
