"""Compact summaries of large tables: distinct-count sketches, score histograms, frequent tokens and a Bloom filter."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    xxhash64,
)

from namesake.functions.text import tokens
from namesake.functions.utc import month_label
from namesake.functions.variants import profile_tokens
from namesake.operators import replies
from namesake.operators.relational import join_skewed
from namesake.workspace import materialize

# 2 ** 14 registers per sketch (8 KB), for a standard error of 0.8%.
SKETCH_PRECISION = 14
# These settings give the Bloom filter a false positive rate of about 0.1%.
BLOOM_BITS_PER_TOKEN = 24
BLOOM_HASH_COUNT = 7


def build_monthly_hll_sketches(responses: DataFrame) -> DataFrame:
    """Compute the hit count and HyperLogLog sketches of identities and agents for each month that has hits."""
    with_hits = replies.parse_responses(responses).filter("size(hits) > 0")
    # Hash identifiers to reduce shuffle size and to count empty strings, which a string sketch would skip.
    hashed_ids = expr(
        "transform(hits, hit -> IF(hit.orcid_id IS NULL, NULL, xxhash64(hit.orcid_id)))"
    )
    deduplicated = with_hits.select(
        "response_id", "agent_id", "fetched_at", hashed_ids.alias("identities")
    ).distinct()
    hits = deduplicated.withColumn("month_label", month_label("fetched_at")).withColumn(
        "identity", explode("identities")
    )
    return hits.groupBy("month_label").agg(
        count("*").alias("hit_count"),
        hll_sketch_agg("identity", SKETCH_PRECISION).alias("identities"),
        hll_sketch_agg("agent_id", SKETCH_PRECISION).alias("agents"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct identities and agents per month, plus an ``all`` row that merges the given months."""
    aggs = [
        coalesce(F.sum("hit_count"), lit(0)).alias("hit_count"),
        hll_sketch_estimate(hll_union_agg("identities")).alias("identity_estimate"),
        hll_sketch_estimate(hll_union_agg("agents")).alias("agent_estimate"),
    ]
    return (
        sketches.groupBy("month_label")
        .agg(*aggs)
        .union(sketches.select(lit("all"), *aggs))
    )


def compute_monthly_score_quantiles(
    scored: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute exact monthly percentiles of ``score`` from a histogram, which is small as there are only 101 scores."""
    histogram = scored.groupBy(
        month_label("fetched_at").alias("month_label"), "score"
    ).count()
    cumulative_window = Window.partitionBy("month_label").orderBy("score")
    month_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "no_higher": F.sum("count").over(cumulative_window),
            "hit_count": F.sum("count").over(month_window),
        }
    )
    at_or_above = cumulative.withColumn("pct", explode(lit(list(percentiles)))).filter(
        "100 * no_higher >= pct * hit_count"
    )
    return at_or_above.groupBy("month_label", "pct", "hit_count").agg(
        F.min("score").alias("score")
    )


def find_frequent_tokens(authors: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Return the tokens that occur in at least a fraction ``min_support`` of author names.

    Counts are exact: deduplicating authors needs a shuffle anyway, and partial aggregation makes counting cheap.
    """
    distinct_authors = authors.select("id", "display_name").distinct()
    # Append an empty sentinel token to every author to get the total author count in the same pass.
    author_tokens = array_append(tokens(coalesce("display_name", lit(""))), "")
    counts = (
        distinct_authors.select(explode(author_tokens).alias("token"))
        .groupBy("token")
        .agg(count("*").alias("author_estimate"))
    )
    counts = materialize(counts)
    author_count = counts.filter("token = ''").select("author_estimate").scalar()
    return counts.filter("token <> ''").filter(
        col("author_estimate") / author_count >= min_support
    )


def registry_filter(registry: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the registry's tokens, stored as a table of indexed 64-bit words.

    All bits for a token fall in one word, so the filter is built with an aggregation and probed with a join, and it
    never has to fit on one machine. ``word_count`` is repeated on every row, but Parquet stores it only once.
    """
    hashes = materialize(
        registry.select(explode(profile_tokens()).alias("token"))
        .select(_token_hash())
        .distinct()
    )
    word_count = max(1, math.ceil(hashes.count() * BLOOM_BITS_PER_TOKEN / 64))
    words = hashes.groupBy(_bloom_word_index(word_count)).agg(
        bit_or(_bloom_bit_mask()).alias("bits")
    )
    return words.withColumn("word_count", lit(word_count).cast("bigint"))


def screen_last_names(kept_agents: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Flag an agent as ``worth_lookup`` if any token of its last name passes the registry's Bloom filter.

    There are no false negatives, and false positives are rare.
    """
    first_row = bloom_filter.select("word_count").first()
    agents = kept_agents.select("agent_id", "last_name")
    name_tokens = (
        agents.select("last_name")
        .distinct()
        .withColumn("token", explode(tokens("last_name")))
    )
    probes = name_tokens.select("last_name", _token_hash()).select(
        "*", _bloom_word_index(first_row["word_count"] if first_row else 1)
    )
    joined = probes.join(bloom_filter, "word").withColumn("wanted", _bloom_bit_mask())
    positives = (
        joined.filter("bits & wanted = wanted")
        .selectExpr("last_name", "true AS worth_lookup")
        .distinct()
    )
    return join_skewed(agents, positives, ["last_name"], "left").fillna(
        {"worth_lookup": False}
    )


def _token_hash() -> Column:
    return xxhash64("token").alias("token_hash")


def _bloom_word_index(word_count: int) -> Column:
    return pmod("token_hash", lit(word_count)).alias("word")


def _bloom_bit_mask() -> Column:
    return expr(
        " | ".join(
            f"shiftleft(1L, hash(token_hash, {seed}) & 63)"
            for seed in range(BLOOM_HASH_COUNT)
        )
    )
