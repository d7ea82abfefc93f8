"""Paginated version of the main job, with progress checkpoints so that an interrupted run can resume."""

import math

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from namesake.catalog import job
from namesake.operators import cleaning
from namesake.operators.matching import MATCH_SCHEMA, accept_hits
from namesake.operators.relational import with_row_number
from namesake.settings import DEFAULT_RULES, CleaningRules, Thresholds
from namesake.sources.candidates import CandidateSource, RecordedResponses
from namesake.sources.csv_outputs import REJECT_SCHEMA, format_reject_rows
from namesake.sources.formats import CSV
from namesake.sources.stored import StoredTable
from namesake.sources.tables import SCHEMAS, read_table, read_tables
from namesake.workspace import resolve_output_folder

PAGE_SIZE = 1000
PAGED_AGENT_SCHEMA = f"{SCHEMAS['agents']}, page_offset bigint, batch bigint"
PAGE_SCHEMA = "page_offset bigint, first_agent_id bigint, last_agent_id bigint, agent_count bigint"


def with_pages(agents: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Add ``page_offset``, the zero-based row offset at which each agent's page starts when ordered by ``agent_id``."""
    numbered = with_row_number(agents, ["agent_id"], "position")
    return numbered.selectExpr(
        *agents.columns, f"(position - 1) div {page_size} * {page_size} AS page_offset"
    )


class PagedRun:
    """A resumable run that assigns pages once, processes them in batches, and persists all state in ``folder``.

    Each batch writes its rejects, its matches and then its finished pages, all labelled with the batch number.
    Appends are idempotent per label, so a batch interrupted between any two writes can safely be rerun.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: CleaningRules = DEFAULT_RULES,
        thresholds: Thresholds = Thresholds(),
    ):
        self.rules = rules
        self.thresholds = thresholds
        self.agents = StoredTable(spark, f"{folder}/paged_agents", PAGED_AGENT_SCHEMA)
        self.rejects = StoredTable(
            spark, f"{folder}/rejects", REJECT_SCHEMA, CSV, partition_by=["output_name"]
        )
        self.matches = StoredTable(spark, f"{folder}/matched", MATCH_SCHEMA, CSV)
        self.finished_pages = StoredTable(
            spark, f"{folder}/finished_pages", PAGE_SCHEMA
        )

    def prepare(
        self, agents: DataFrame, batches: int, page_size: int = PAGE_SIZE
    ) -> None:
        """Assign eligible agents to pages and pages to ``batches``, unless a previous attempt already did so."""
        if self.agents.exists():
            return
        paged = with_pages(
            cleaning.filter_eligible_agents(agents, self.rules), page_size
        )
        agents_per_batch = page_size * max(
            1, math.ceil(paged.count() / page_size / batches)
        )
        self.agents.replace(
            paged.withColumn("batch", expr(f"page_offset div {agents_per_batch}"))
        )

    def open_batches(self) -> list[Row]:
        """Return the batch number and the minimum and maximum ``agent_id`` of each batch not yet marked finished."""
        finished_labels = self.finished_pages.labels()
        batches = (
            self.agents.read()
            .groupBy("batch")
            .agg(F.min("agent_id"), F.max("agent_id"))
            .collect()
        )
        return sorted(
            batch for batch in batches if str(batch["batch"]) not in finished_labels
        )

    def run_batch(self, batch: Row, source: CandidateSource) -> None:
        """Link the agents in one batch from ``open_batches``, and mark its pages as finished."""
        batch_number, first_agent_id, last_agent_id = batch
        agents = self.agents.read().filter(col("batch") == batch_number)
        label = str(batch_number)
        self.rejects.append(
            format_reject_rows(cleaning.get_rejected_agents(agents, self.rules)), label
        )
        enriched = source.for_agents(first_agent_id, last_agent_id).enrich(
            cleaning.get_searched_names(agents, self.rules)
        )
        self.matches.append(accept_hits(enriched, self.thresholds), label)
        pages = agents.groupBy("page_offset").agg(
            F.min("agent_id"), F.max("agent_id"), count("*")
        )
        self.finished_pages.append(pages.toDF(*self.finished_pages.columns), label)

    def finish(self, source: CandidateSource) -> None:
        for batch in self.open_batches():
            self.run_batch(batch, source)

    def report(self) -> DataFrame:
        """Return the finished pages with reject and match counts computed from the written outputs."""
        rejects = self.rejects.read().selectExpr("agent_id", "true AS is_reject")
        matches = self.matches.read().selectExpr("agent_id", "false AS is_reject")
        output_rows = rejects.union(matches).join(self.agents.read(), "agent_id")
        counts = output_rows.groupBy("page_offset").agg(
            expr("count_if(is_reject)").alias("reject_count"),
            expr("count_if(NOT is_reject)").alias("match_count"),
        )
        return (
            self.finished_pages.read()
            .join(counts, "page_offset", "left")
            .fillna(0, counts.columns[1:])
        )


@job
def page_agents(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Assign each eligible agent to a page, so that filtering on ``page_offset`` returns a deterministic page."""
    return with_pages(
        cleaning.filter_eligible_agents(read_table(spark, data_dir, "agents")),
        page_size,
    )


@job
def link_names_paged(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    page_size: int = PAGE_SIZE,
    batches: int = 2,
) -> DataFrame:
    """Link names page by page, resuming any existing run in ``output_dir``, and return a per-page report.

    The job simulates a restart: the first run stops halfway, and the second resumes from the persisted state alone.
    """
    folder = resolve_output_folder(spark, output_dir)
    agents, responses = read_tables(spark, data_dir, "agents", "responses")
    source = RecordedResponses(responses)

    initial_run = PagedRun(spark, folder)
    initial_run.prepare(agents, batches, page_size)
    pending_batches = initial_run.open_batches()
    for batch in pending_batches[: len(pending_batches) // 2]:
        initial_run.run_batch(batch, source)

    resumed_run = PagedRun(spark, folder)
    resumed_run.finish(source)
    return resumed_run.report()
