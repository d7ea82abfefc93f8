"""Jobs that compute compact, approximate summaries of large tables."""

from pyspark.sql import DataFrame, SparkSession

from namesake.catalog import job
from namesake.operators import cleaning, matching, replies, summaries
from namesake.sources.published import publish
from namesake.sources.tables import read_table, read_tables
from namesake.workspace import resolve_output_folder


@job
def approx_distinct_identities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish mergeable monthly HyperLogLog sketches of the lookups, and estimate distinct identities and agents."""
    sketches = summaries.build_monthly_hll_sketches(
        read_table(spark, data_dir, "responses")
    )
    return summaries.estimate_distinct_counts(
        publish(sketches, f"{resolve_output_folder(spark, output_dir)}/reach_sketches")
    )


@job
def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly score quantiles over all historical hits for valid agents, to monitor drift."""
    names = cleaning.get_searched_names(read_table(spark, data_dir, "agents"))
    candidates = replies.get_historical_candidates(
        names, read_table(spark, data_dir, "responses")
    )
    return summaries.compute_monthly_score_quantiles(
        matching.with_best_score(candidates)
    )


@job
def approx_common_tokens(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the name tokens that are too frequent in the ``authors`` table to identify a person."""
    return summaries.find_frequent_tokens(
        read_table(spark, data_dir, "authors"), min_share
    )


@job
def approx_registry_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a Bloom filter of registry tokens, and flag last names that are definitely absent to save API calls."""
    agents, registry = read_tables(spark, data_dir, "agents", "registry")
    path = f"{resolve_output_folder(spark, output_dir)}/registry_filter"
    bloom_filter = publish(summaries.registry_filter(registry), path)
    return summaries.screen_last_names(cleaning.kept_agents(agents), bloom_filter)
