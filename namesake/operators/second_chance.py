"""Fallback matching strategies for names that the standard search and scoring miss."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_union,
    col,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    lower,
    sort_array,
    substring,
)

from namesake.functions import text
from namesake.functions.similarity import best_choice
from namesake.functions.variants import profile_tokens, variant_slots
from namesake.operators.relational import (
    join_skewed,
    top_n_per_key,
    with_columns_evaluated_once,
)
from namesake.operators.replies import get_current_candidates
from namesake.operators.search import holder_counts
from namesake.operators.similar_names import find_similar_names
from namesake.settings import CLOSE_SCORE, Thresholds
from namesake.workspace import materialize

HIT_KEY = ("agent_id", "hit_pos", "orcid_id")


def match_initials(
    rejected: DataFrame,
    registry: DataFrame,
    keep_columns: Sequence[str] = ("agent_id",),
) -> DataFrame:
    """Match agents rejected for a single-letter first name to profiles with the same initial and family name.

    Returns each agent's ``candidate_count``, and the ``orcid_id`` if exactly one profile matches.
    """

    def join_keys(
        first: text.ColumnOrName, last: text.ColumnOrName
    ) -> dict[str, Column]:
        initial = lower(substring(text.trim_whitespace(first), 1, 1))
        return {"initial": initial, "family": lower(text.trim_whitespace(last))}

    initials = rejected.filter("reject_reason = 'short_name'").filter(
        col("first_name").rlike(r"\A\p{L}\z")
    )
    queries = initials.withColumns(join_keys("first_name", "last_name")).filter(
        "length(family) >= 2"
    )
    profiles = with_columns_evaluated_once(
        registry,
        **join_keys(*map(text.strip_punctuation, ("given_names", "family_names"))),
    )
    counts = profiles.groupBy("initial", "family").agg(
        count("*").alias("fits"), F.min("orcid_id").alias("orcid_id")
    )
    return join_skewed(queries, counts, ["initial", "family"], "left").selectExpr(
        *keep_columns,
        "coalesce(fits, 0) AS candidate_count",
        "IF(fits = 1, orcid_id, NULL) AS orcid_id",
    )


def match_nicknames(
    kept_agents: DataFrame,
    responses: DataFrame,
    nicknames: DataFrame,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Rescore hits with nicknames expanded to given names, and return those that improve and meet the threshold."""
    nickname_map = nicknames.select(
        text.trim_and_lower("nickname").alias("nickname"), "given_name"
    )
    nickname_map = nickname_map.filter("nickname <> '' AND given_name <> ''").distinct()
    agents = kept_agents.withColumn("nickname", text.trim_and_lower("first_name"))
    nicknamed_agents = join_skewed(agents, nickname_map, ["nickname"], "left_semi")
    expanded = join_skewed(
        get_current_candidates(nicknamed_agents, responses), nickname_map, ["nickname"]
    )
    scored = with_columns_evaluated_once(
        expanded.withColumn("variants", variant_slots()),
        plain=best_choice("searched_name", "variants")["score"],
        match_confidence=best_choice(
            text.build_search_name("given_name", "middle_name", "last_name"), "variants"
        )["score"],
    ).withColumn(
        "plain_confidence", expr(f"IF(plain >= {thresholds.floor}, plain, NULL)")
    )
    improved = scored.filter(
        f"match_confidence >= greatest({thresholds.pass_mark}, plain_confidence + 1)"
    )
    best = top_n_per_key(improved, HIT_KEY, [desc("match_confidence"), "given_name"], 1)
    return best.select(*HIT_KEY, "given_name", "match_confidence", "plain_confidence")


def find_nearest_profiles(
    names: DataFrame, registry: DataFrame, min_score: int = CLOSE_SCORE
) -> DataFrame:
    """Find each name's most similar profile in the full registry, and count those scoring at least ``min_score``."""
    queries = materialize(
        names.filter("searched_name <> ''").selectExpr(
            "agent_id", "searched_name AS left_name"
        )
    )
    # Group profiles with identical name sets so that common names do not cause join fan-out.
    all_names = sort_array(array_distinct(array_compact(variant_slots())))
    groups = registry.groupBy(all_names.alias("all_names")).agg(
        F.min("orcid_id").alias("orcid_id"), count("*").alias("profiles")
    )
    variants = materialize(
        groups.selectExpr("explode(all_names) AS right_name", "orcid_id", "profiles")
    )
    pairs = find_similar_names(
        queries.selectExpr("left_name AS name"),
        variants.selectExpr("right_name AS name"),
        min_score,
    )
    nearest = (
        variants.join(pairs, "right_name")
        .groupBy("left_name", "orcid_id", "profiles")
        .agg(F.max("score").alias("score"))
        .groupBy("left_name")
        .agg(
            expr("min_by(orcid_id, struct(-score, orcid_id))").alias("orcid_id"),
            F.max("score").alias("match_confidence"),
            F.sum("profiles").alias("profile_count"),
        )
    )
    return join_skewed(queries, nearest, ["left_name"]).drop("left_name")


def compute_idf_weighted_scores(
    candidates: DataFrame, registry: DataFrame
) -> DataFrame:
    """Compute the cosine ``similarity`` between name and hit tokens, weighted by their IDF in the registry."""
    tokenized = with_columns_evaluated_once(
        candidates, ours=text.tokens("searched_name"), theirs=profile_tokens()
    )
    terms = tokenized.withColumn(
        "token", explode_outer(array_union("ours", "theirs"))
    ).selectExpr(
        *HIT_KEY,
        "token",
        "array_contains(ours, token) AS in_name",
        "array_contains(theirs, token) AS in_hit",
    )
    doc_frequencies = holder_counts(
        registry.select(explode(profile_tokens()).alias("token"))
    )
    idf_squared = expr(
        f"pow(1 + ln({1 + registry.count()} / (1 + coalesce(holders, 0))), 2)"
    )
    weighted = join_skewed(terms, doc_frequencies, ["token"], "left").withColumn(
        "square", idf_squared
    )
    cosine = """sum(square) FILTER (WHERE in_name AND in_hit)
        / sqrt(sum(square) FILTER (WHERE in_name) * sum(square) FILTER (WHERE in_hit))"""
    return weighted.groupBy(*HIT_KEY).agg(
        expr("int(count_if(in_name AND in_hit))").alias("shared_tokens"),
        expr(f"coalesce({cosine}, 0)").alias("similarity"),
    )
