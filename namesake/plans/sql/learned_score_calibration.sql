-- The isotonic fit at a score is the highest, over all starts up to it, of the lowest mean over all ends from it on.
WITH counts AS MATERIALIZED (
    SELECT
        score,
        count(*) AS pair_count,
        count(*) FILTER (WHERE is_same) AS same_count
    FROM judged_pairs
    GROUP BY score
), spans AS (
    SELECT
        low.score AS lowest,
        high.score AS highest,
        sum(high.same_count) OVER so_far / sum(high.pair_count) OVER so_far AS mean
    FROM counts low JOIN counts high ON low.score <= high.score
    WINDOW so_far AS (PARTITION BY low.score ORDER BY high.score)
)
SELECT score, pair_count, same_count, max(lowest_mean) AS probability
FROM (
    SELECT score, pair_count, same_count, lowest, min(mean) AS lowest_mean
    FROM counts JOIN spans ON score BETWEEN lowest AND highest
    GROUP BY ALL
)
GROUP BY ALL
