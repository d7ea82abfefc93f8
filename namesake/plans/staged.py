"""The main job with its three stages checkpointed, so that an interrupted run resumes from the last completed one."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from namesake.catalog import job
from namesake.operators.cleaning import kept_agents
from namesake.operators.matching import MATCH_SCHEMA, accept_hits
from namesake.settings import DEFAULT_RULES, CleaningRules, Thresholds
from namesake.sources.candidates import (
    ENRICHED_SCHEMA,
    CandidateSource,
    RecordedResponses,
)
from namesake.sources.stored import StoredTable
from namesake.sources.tables import SCHEMAS, read_table
from namesake.workspace import new_run_label, resolve_output_folder


@dataclass(frozen=True)
class StagedRun:
    """A run that computes and checkpoints each stage on first access, overwriting any checkpoint with another label.

    Inputs are passed as loader functions, so a resumed run never opens the inputs of stages that are already complete.
    """

    spark: SparkSession
    folder: str
    run_label: str
    open_agents: Callable[[], DataFrame]
    open_source: Callable[[], CandidateSource]
    rules: CleaningRules = DEFAULT_RULES
    thresholds: Thresholds = Thresholds()

    def cleaned(self) -> DataFrame:
        schema = f"{SCHEMAS['agents']}, searched_name string"
        return self._stage(
            "cleaned", schema, lambda: kept_agents(self.open_agents(), self.rules)
        )

    def enriched(self) -> DataFrame:
        def enrich() -> DataFrame:
            names = self.cleaned().select("agent_id", "searched_name")
            return self.open_source().enrich(names)

        return self._stage("enriched", ENRICHED_SCHEMA, enrich)

    def matched(self) -> DataFrame:
        return self._stage(
            "matched",
            MATCH_SCHEMA,
            lambda: accept_hits(self.enriched(), self.thresholds),
        )

    def report(self) -> DataFrame:
        """Return each valid agent's lookup status, hit count, match count and best score."""
        agg_exprs = [
            count("*").alias("match_count"),
            F.max("match_confidence").alias("best_confidence"),
        ]
        match_stats = self.matched().groupBy("agent_id").agg(*agg_exprs)
        agents = (
            self.enriched()
            .withColumn("hit_count", expr("IF(status = 'ok', size(hits), 0)"))
            .drop("hits")
        )
        return agents.join(match_stats, "agent_id", "left").fillna({"match_count": 0})

    def _stage(
        self, name: str, schema: str, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        table = StoredTable(self.spark, f"{self.folder}/{name}", schema)
        if self.run_label not in table.labels():
            table.replace(compute(), self.run_label)
        return table.read()


@job
def link_stage_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_label: str | None = None,
) -> DataFrame:
    """Link names, checkpointing each stage as Parquet, and report on each valid agent. Reuse ``run_label`` to resume.

    The job simulates a restart: the first run stops after the enriched stage, and the second resumes from there.
    """
    folder = resolve_output_folder(spark, output_dir)
    label = run_label or new_run_label()

    def create_run() -> StagedRun:
        return StagedRun(
            spark,
            folder,
            label,
            open_agents=lambda: read_table(spark, data_dir, "agents"),
            open_source=lambda: RecordedResponses(
                read_table(spark, data_dir, "responses")
            ),
        )

    create_run().enriched()
    return create_run().report()
