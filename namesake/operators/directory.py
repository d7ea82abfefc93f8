"""Build one record per identified researcher with their agents, collecting activity, partners and publications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from namesake.operators.authors import with_cited_identifier
from namesake.operators.relational import (
    join_skewed,
    top_n_per_key,
    with_group_aggregates,
)
from namesake.workspace import materialize

# Events with at least this many members are never expanded into individual member pairs.
LARGE_EVENT_SIZE = 16


def collector_directory(
    identities: DataFrame, collectors: DataFrame, authors: DataFrame
) -> DataFrame:
    """Return one row per identity that is some agent's unambiguous best match. Counts and sums default to 0."""
    agents = materialize(identities.filter("is_clear").select("agent_id", "orcid_id"))
    time_range_aggs = [
        F.min("created_at").alias("first"),
        F.max("created_at").alias("last"),
    ]
    identity_events = collectors.join(agents, "agent_id").withColumnRenamed(
        "collecting_event_id", "event"
    )
    identity_events = materialize(
        identity_events.groupBy("orcid_id", "event").agg(*time_range_aggs)
    )
    activity = identity_events.groupBy("orcid_id").agg(
        count("event").alias("event_count"),
        F.min("first").alias("first_catalogued"),
        F.max("last").alias("last_catalogued"),
    )
    cited_authors = with_cited_identifier(
        authors.filter("orcid IS NOT NULL")
        .select("id", "orcid", "works_count")
        .distinct()
    )
    works_totals = cited_authors.groupBy("orcid_id").agg(
        F.sum("works_count").alias("works_total")
    )
    directory = agents.groupBy("orcid_id").agg(
        sort_array(collect_list("agent_id")).alias("agent_ids")
    )
    for summary in (
        activity,
        summarize_partners(identity_events.select("orcid_id", "event").dropna()),
        works_totals,
    ):
        directory = directory.join(summary, "orcid_id", "left")
    return directory.fillna(
        0, ["event_count", "partner_count", "top_partner_events", "works_total"]
    )


def summarize_partners(
    members: DataFrame, large_event_size: int = LARGE_EVENT_SIZE
) -> DataFrame:
    """Compute each identity's partner count and most frequent partner from distinct ``orcid_id``, ``event`` pairs.

    Partner pairs are enumerated only for events with fewer than ``large_event_size`` members. Identities with the
    same set of large events form a group (the ``circle`` column), and large-event partners are counted per group.
    The result does not depend on ``large_event_size``.
    """
    shared_events = materialize(
        with_group_aggregates(members, ["event"], count("*").alias("size")).filter(
            "size > 1"
        )
    )
    large_event_members = shared_events.filter(col("size") >= large_event_size)
    groups = materialize(_hash_event_sets(large_event_members))
    group_events = (
        large_event_members.join(groups, "orcid_id")
        .select("circle", "event")
        .distinct()
    )
    group_overlaps = materialize(
        _count_shared_events(group_events).toDF("circle", "partner_circle", "crowds")
    )

    small_event_members = shared_events.filter(col("size") < large_event_size).select(
        "orcid_id", "event"
    )
    small_event_pairs = (
        _count_shared_events(small_event_members)
        .toDF("orcid_id", "partner", "parties")
        .filter("partner <> orcid_id")
    )
    partners = small_event_pairs.selectExpr(
        "orcid_id", "partner", "parties AS events", "1L AS new_partners"
    )
    if not group_overlaps.isEmpty():
        partners = partners.union(
            _find_overlapping_partners(small_event_pairs, groups, group_overlaps)
        ).union(_find_top_large_event_partners(groups, group_overlaps))
    return partners.groupBy("orcid_id").agg(
        F.sum("new_partners").alias("partner_count"),
        expr("min_by(partner, struct(-events, partner))").alias("top_partner_id"),
        F.max("events").alias("top_partner_events"),
    )


def _hash_event_sets(members: DataFrame) -> DataFrame:
    """Hash each identity's event set to a 128-bit digest, which unlike a list is reduced by partial aggregation."""
    hash_halves = (
        bit_xor(xxhash64(lit(half), "event")).alias(half) for half in ("high", "low")
    )
    return members.groupBy("orcid_id").agg(struct(*hash_halves).alias("circle"))


def _count_shared_events(memberships: DataFrame) -> DataFrame:
    """Self-join (member, event) rows to count the events shared by each pair of members, including self-pairs."""
    cooccurrences = memberships.toDF("one", "event").join(
        memberships.toDF("other", "event"), "event"
    )
    return cooccurrences.groupBy("one", "other").count()


def _find_overlapping_partners(
    small_event_pairs: DataFrame, groups: DataFrame, group_overlaps: DataFrame
) -> DataFrame:
    """Sum the event counts of partners who share both small and large events, and correct for double counting them."""
    pairs_with_groups = small_event_pairs.join(groups, "orcid_id").join(
        groups.toDF("partner", "partner_circle"), "partner"
    )
    overlapping_pairs = pairs_with_groups.join(
        group_overlaps, ["circle", "partner_circle"]
    )
    return overlapping_pairs.selectExpr(
        "orcid_id", "partner", "parties + crowds AS events", "-1L AS new_partners"
    )


def _find_top_large_event_partners(
    groups: DataFrame, group_overlaps: DataFrame
) -> DataFrame:
    """Return each identity's top partner and total partner count, considering large events only."""
    group_sizes = groups.groupBy(col("circle").alias("partner_circle")).count()
    partner_counts = (
        join_skewed(group_overlaps, group_sizes, ["partner_circle"])
        .groupBy("circle")
        .agg(F.sum("count").alias("reach"))
    )
    # Keep two candidates per group, since an identity can't be its own partner.
    lowest_ids = top_n_per_key(
        groups.toDF("partner", "partner_circle"), ["partner_circle"], ["partner"], 2
    ).drop("rank")
    group_candidates = top_n_per_key(
        join_skewed(group_overlaps, lowest_ids, ["partner_circle"]),
        ["circle"],
        [desc("crowds"), "partner"],
        2,
    )
    candidates = join_skewed(
        groups, group_candidates.join(partner_counts, "circle"), ["circle"]
    ).filter("partner <> orcid_id")
    top_partners = top_n_per_key(candidates, ["orcid_id"], ["rank"], 1, "choice")
    return top_partners.selectExpr(
        "orcid_id", "partner", "crowds AS events", "reach - 1 AS new_partners"
    )
