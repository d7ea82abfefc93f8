"""Score registry candidates against the names that were searched."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    expr,
    isnotnull,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from namesake.functions.similarity import best_choice
from namesake.functions.variants import variant_label, variant_slots
from namesake.operators.cleaning import get_searched_names
from namesake.operators.relational import latest_per_key, with_columns_evaluated_once
from namesake.operators.replies import (
    RESPONSE_ORDER,
    get_current_candidates,
    explode_hits,
    parse_responses,
)
from namesake.settings import MATCH_THRESHOLD, SCORE_FLOOR, Thresholds

MATCH_SCHEMA = (
    "agent_id bigint, full_name string, target_name string, best_match_source_field string, orcid_id string, "
    "match_confidence int"
)
MATCH_COLUMNS = (
    "agent_id",
    "full_name",
    "target_name",
    "best_match_source_field",
    "orcid_id",
    "match_confidence",
)
SCORED_HIT_COLUMNS = ("agent_id", "hit_pos", *MATCH_COLUMNS[1:])


def name_variants(profiles: DataFrame) -> DataFrame:
    """Explode each profile into one row per name variant, numbered in tie-break order."""
    slots = transform(
        variant_slots(),
        lambda name, slot: struct(name.alias("name"), slot.alias("slot")),
    )
    non_null_slots = F.filter(slots, lambda variant: variant["name"].isNotNull())
    return profiles.select(
        "orcid_id", posexplode(non_null_slots).alias("variant_pos", "variant")
    ).select(
        "orcid_id",
        "variant_pos",
        variant_label("variant.slot").alias("source_field"),
        "variant.name",
    )


def with_best_score(profiles: DataFrame) -> DataFrame:
    """Add ``score``: the highest score between ``searched_name`` and any name variant, with no floor applied."""
    return with_columns_evaluated_once(
        profiles, score=best_choice("searched_name", variant_slots())["score"]
    )


def score_candidates(
    candidates: DataFrame,
    floor: int = SCORE_FLOOR,
    variants: Column | None = None,
    scorer: Callable[..., Column] = best_choice,
) -> DataFrame:
    """Find each candidate's best-matching name variant for its ``searched_name``, without a shuffle.

    Adds ``full_name`` (the searched name), ``best_score``, ``target_name``, ``best_match_source_field`` and
    ``match_confidence``. The last three are null when the best score is below ``floor``, and on rows with a null
    ``hit_pos``, which represent searches that returned no hits.
    """
    variants = variant_slots() if variants is None else variants
    with_variants = candidates.withColumn(
        "variants", when(isnotnull("hit_pos"), variants)
    )
    scored = with_columns_evaluated_once(
        with_variants, best=scorer("searched_name", "variants")
    )
    best_slot = f"IF(best.score >= {floor}, best.slot, NULL)"
    best_match_columns = {
        "full_name": col("searched_name"),
        "best_score": col("best.score"),
        "target_name": expr(f"variants[{best_slot}]"),
        "best_match_source_field": variant_label(best_slot),
        "match_confidence": expr(f"IF(best.score >= {floor}, best.score, NULL)"),
    }
    return scored.withColumns(best_match_columns).drop("variants", "best")


def passes(threshold: int = MATCH_THRESHOLD) -> Column:
    """Check whether a scored candidate meets ``threshold``. Never null, so its negation selects all other rows."""
    return expr(f"coalesce(match_confidence >= {threshold}, false)")


def accept_hits(
    names_with_hits: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Score the ``hits`` of each ``searched_name`` and keep those that meet the match threshold."""
    return score_candidates(explode_hits(names_with_hits), thresholds.floor).filter(
        passes(thresholds.pass_mark)
    )


def score_current_hits(
    agents: DataFrame, responses: DataFrame, floor: int = SCORE_FLOOR
) -> DataFrame:
    """Score every hit in the current response of each agent that passes cleaning."""
    return score_candidates(
        get_current_candidates(get_searched_names(agents), responses), floor
    )


def get_accepted_matches(agents: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the scored hits that meet the match threshold."""
    return (
        score_current_hits(agents, responses)
        .filter(passes())
        .select(*SCORED_HIT_COLUMNS)
    )


def get_earlier_and_current_matches(
    agents: DataFrame, responses: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the accepted matches for responses before ``cutoff`` (``is_earlier``) and for all (``is_current``).

    A response that is its agent's latest in both sets is parsed and scored only once.
    """
    flagged = responses.withColumn("is_earlier", col("fetched_at") < lit(cutoff))
    latest_responses = latest_per_key(
        flagged, ["agent_id", "is_earlier"], RESPONSE_ORDER
    )
    is_current = col("is_earlier") == bool_and("is_earlier").over(
        Window.partitionBy("agent_id")
    )
    agent_responses = get_searched_names(agents).join(
        latest_responses.withColumn("is_current", is_current).hint("merge"), "agent_id"
    )
    return accept_hits(parse_responses(agent_responses)).select(
        *SCORED_HIT_COLUMNS, "is_earlier", "is_current"
    )
