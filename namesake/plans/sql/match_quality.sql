SELECT
    threshold,
    count(*) FILTER (WHERE score >= threshold AND is_same) AS true_accepts,
    count(*) FILTER (WHERE score >= threshold AND NOT is_same) AS false_accepts,
    count(*) FILTER (WHERE score < threshold AND is_same) AS missed,
    true_accepts / nullif(true_accepts + false_accepts, 0) AS match_precision,
    true_accepts / nullif(true_accepts + missed, 0) AS match_recall
FROM thresholds LEFT JOIN judged_pairs ON is_same OR score >= threshold
GROUP BY threshold
