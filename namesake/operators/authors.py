"""Match against the scholarly author catalogue, a secondary source of identities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from namesake.functions.identifiers import identifier_error, normalise_identifier
from namesake.functions.similarity import plain_score
from namesake.operators.identities import PAIR_KEY
from namesake.operators.matching import passes
from namesake.operators.relational import (
    apply_to_distinct_values,
    with_columns_evaluated_once,
)
from namesake.operators.search import search_authors
from namesake.settings import MATCH_THRESHOLD
from namesake.workspace import materialize


def with_cited_identifier(authors: DataFrame) -> DataFrame:
    """Validate ``orcid``, adding ``orcid_id`` if valid or a ``fault`` (``absent``, ``bad_form``, ``bad_check``) if not."""
    normalised = with_columns_evaluated_once(
        authors, orcid_id=normalise_identifier("orcid")
    )
    error_code = when(expr("coalesce(trim(orcid), '') = ''"), "absent").otherwise(
        identifier_error(col("orcid_id"))
    )
    return with_columns_evaluated_once(normalised, fault=error_code).withColumn(
        "orcid_id", expr("IF(fault IS NULL, orcid_id, NULL)")
    )


def validate_identifiers(authors: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each author's raw ``orcid`` with a ``status``: an error code, or ``listed``/``unlisted`` in the registry."""
    author_orcids = materialize(
        with_cited_identifier(authors.selectExpr("id AS author_id", "orcid").distinct())
    )
    # Most authors have no valid identifier. They bypass the join to avoid skew on the null join key.
    registry_ids = registry.selectExpr("orcid_id", "'listed' AS listing")
    valid_orcids = author_orcids.filter("fault IS NULL").join(
        registry_ids, "orcid_id", "left"
    )
    all_orcids = valid_orcids.unionByName(
        author_orcids.filter("fault IS NOT NULL"), allowMissingColumns=True
    )
    return all_orcids.selectExpr(
        "author_id",
        "coalesce(fault, listing, 'unlisted') AS status",
        "orcid_id",
        "orcid",
    )


def author_links(
    names: DataFrame, authors: DataFrame, threshold: int = MATCH_THRESHOLD
) -> DataFrame:
    """Link each name to the authors whose display name scores at least ``threshold``, with their ``orcid_id`` if valid."""
    catalogue = with_cited_identifier(authors).drop("orcid", "fault")

    def match_authors(distinct_names: DataFrame) -> DataFrame:
        candidates = search_authors(distinct_names, catalogue)
        scored = with_columns_evaluated_once(
            candidates, match_confidence=plain_score("searched_name", "display_name")
        )
        return scored.filter(passes(threshold))

    links = apply_to_distinct_values(names, "searched_name", match_authors)
    return links.select(
        "agent_id",
        "author_id",
        "display_name",
        "works_count",
        "orcid_id",
        "match_confidence",
    )


def combine_evidence(matches: DataFrame, author_links: DataFrame) -> DataFrame:
    """Aggregate links from both sources into one row per agent and identifier, with its ``evidence`` and scores."""
    from_registry = matches.selectExpr(
        *PAIR_KEY, "match_confidence AS registry_confidence"
    )
    from_authors = author_links.selectExpr(
        *PAIR_KEY, "match_confidence AS author_confidence", "works_count"
    )
    links = from_registry.unionByName(from_authors, allowMissingColumns=True).filter(
        "orcid_id IS NOT NULL"
    )
    evidence_sql = """CASE
        WHEN count(author_confidence) = 0 THEN 'registry_only'
        WHEN count(registry_confidence) = 0 THEN 'authors_only'
        ELSE 'both' END"""
    return links.groupBy(*PAIR_KEY).agg(
        expr(evidence_sql).alias("evidence"),
        F.max("registry_confidence").alias("registry_confidence"),
        F.max("author_confidence").alias("author_confidence"),
        count("author_confidence").alias("author_count"),
        expr("coalesce(sum(works_count), 0)").alias("works_total"),
    )
