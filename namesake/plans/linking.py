"""The main job: link agents' names to registry identities, and write the matches and the rejected names."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit

from namesake.catalog import job
from namesake.operators import cleaning
from namesake.operators.matching import (
    MATCH_COLUMNS,
    MATCH_SCHEMA,
    SCORED_HIT_COLUMNS,
    passes,
    score_candidates,
)
from namesake.operators.relational import apply_to_distinct_values
from namesake.operators.replies import explode_hits
from namesake.settings import DEFAULT_RULES, CleaningRules, Thresholds
from namesake.sources.candidates import (
    CandidateSource,
    LiveRegistry,
    RecordedResponses,
    RegistryTable,
)
from namesake.sources.csv_outputs import RunFiles, write_drop_log
from namesake.sources.lookup import NameLookup, RemoteSearch
from namesake.sources.match_table import TargetTable, replace_matches
from namesake.sources.published import PublishedTable
from namesake.sources.tables import read_tables
from namesake.sources.token_index import read_or_build_index
from namesake.workspace import materialize, new_run_label, resolve_output_folder


@dataclass(frozen=True)
class LinkRun:
    """The result of a linking run: CSV ``files``, ``accepted_hits`` for the target table, and unscored agents."""

    files: RunFiles
    accepted_hits: DataFrame
    rejected: DataFrame
    unanswered: DataFrame

    @property
    def matches(self) -> DataFrame:
        return self.accepted_hits.select(*MATCH_COLUMNS)


def run_linking(
    agents: DataFrame,
    source: CandidateSource,
    output_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    thresholds: Thresholds = Thresholds(),
    run_label: str | None = None,
    agents_are_unique: bool = False,
) -> LinkRun:
    """Clean the agents, score their candidates from ``source``, and write the results as CSV.

    Writes the matches, the four categories of rejected names, and the kept agents with no candidates (each with a
    reason) to ``output_dir/run_label``. Reusing a label appends to its outputs. An agent may match multiple
    identities. Duplicate agent rows are dropped; set ``agents_are_unique`` to skip deduplication.
    """
    agents = agents if agents_are_unique else materialize(agents.distinct())
    spark = agents.sparkSession
    files = RunFiles(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/{run_label or new_run_label()}",
    )
    rejected = cleaning.get_rejected_agents(agents, rules)
    files.append_rejects(rejected)

    is_match = passes(thresholds.pass_mark)
    has_no_hits = isnull("hit_pos")

    def match_names(names: DataFrame) -> DataFrame:
        candidates = explode_hits(source.enrich(names), keep_empty=True)
        return score_candidates(candidates, thresholds.floor).filter(
            is_match | has_no_hits
        )

    names = cleaning.get_searched_names(agents, rules)
    linked = (
        apply_to_distinct_values(names, "searched_name", match_names)
        if source.answers_by_name
        else match_names(names)
    )
    results = materialize(linked.select(*SCORED_HIT_COLUMNS, "status"))
    files.append_matches(results.filter(is_match))
    files.append_without_candidates(results.filter(has_no_hits))
    without_candidates = results.filter(has_no_hits).selectExpr(
        "agent_id", "full_name AS searched_name", "status"
    )
    return LinkRun(
        files, results.filter(is_match).drop("status"), rejected, without_candidates
    )


def publish_run(
    run: LinkRun,
    output_dir: str,
    target: TargetTable | None = None,
    load_matches: Callable[[TargetTable, DataFrame], DataFrame] = replace_matches,
) -> dict[str, DataFrame]:
    """Publish a run's results for downstream consumers, then read back and return all four outputs.

    Overwrites ``output_dir/drop_log`` and loads the matches into ``target`` (default: ``output_dir/match_table``).
    """
    target = target or PublishedTable(
        run.files.spark, f"{output_dir}/match_table", MATCH_SCHEMA
    )
    run.files.append_left_out(load_matches(target, run.accepted_hits))
    return {
        "reject": run.files.read_rejects(),
        "match": run.files.read_matches(),
        "log": write_drop_log(run.rejected, run.unanswered, output_dir),
        "stored": target.read(),
    }


def count_rows_by_agent(**tables: DataFrame) -> DataFrame:
    """Count each agent's rows in each table, as ``<name>_rows`` columns, to reconcile a run's outputs."""
    labelled = (
        df.select("agent_id", lit(name).alias("source")) for name, df in tables.items()
    )
    counts = (count_if(col("source") == name).alias(f"{name}_rows") for name in tables)
    return reduce(DataFrame.union, labelled).groupBy("agent_id").agg(*counts)


@job
def link_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link names to the identities in each agent's latest recorded response."""
    agents, responses = read_tables(spark, data_dir, "agents", "responses")
    return run_linking(
        agents, RecordedResponses(responses), output_dir, agents_are_unique=True
    ).matches


@job
def link_names_from_registry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    token_index: str | None = None,
) -> DataFrame:
    """Link names against a local copy of the registry, so that API rate limits do not constrain the run size."""
    agents, registry = read_tables(spark, data_dir, "agents", "registry")
    source = RegistryTable(registry, read_or_build_index(registry, token_index))
    return run_linking(agents, source, output_dir, agents_are_unique=True).matches


def link_names_live(
    agents: DataFrame, remote: RemoteSearch, output_dir: str | None = None
) -> DataFrame:
    """Link names using the registry's search API. Responses are cached in ``output_dir`` for later runs."""
    resolved_dir = resolve_output_folder(agents.sparkSession, output_dir)
    lookup = NameLookup(agents.sparkSession, remote, f"{resolved_dir}/replies")
    return run_linking(agents, LiveRegistry(lookup), resolved_dir).matches
