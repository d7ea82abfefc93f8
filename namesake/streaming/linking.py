"""Streaming jobs that clean, score and link names from edits, responses and registry updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    isnotnull,
    lower,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from namesake.catalog import job
from namesake.functions.variants import variant_slots
from namesake.operators import replies
from namesake.operators.cleaning import route_names, get_searched_names
from namesake.operators.matching import (
    MATCH_COLUMNS,
    MATCH_SCHEMA,
    get_accepted_matches,
    passes,
    score_candidates,
)
from namesake.operators.relational import join_skewed, top_n_per_key
from namesake.sources.stored import KeyedTable
from namesake.sources.tables import read_table, read_table_if_present, read_tables
from namesake.streaming.base import StreamJob
from namesake.streaming.skew import SaltedTable, find_hot_keys, deduplicate_stream
from namesake.streaming.storage import DailyLog, to_epoch_day, write_bucketed
from namesake.workspace import materialize


class EditRouter(StreamJob):
    """Appends each upserted name to the partition for its route: ``lookup``, ``ineligible`` or a reject reason."""

    inputs = ("agent_edits",)

    def writer(self, edits: DataFrame) -> DataStreamWriter:
        routed = route_names(
            deduplicate_stream(edits.filter("change_kind = 'upsert'"), "edit_id")
        )
        output_df = routed.select("edit_id", "agent_id", "searched_name", "route")
        return (
            output_df.writeStream.format("parquet")
            .partitionBy("route")
            .option("path", f"{self.folder}/routed")
        )

    def result(self) -> DataFrame:
        reader = self.spark.read.schema(
            "edit_id bigint, agent_id bigint, searched_name string, route string"
        )
        return reader.parquet(f"{self.folder}/routed").select(
            "edit_id", "agent_id", "route", "searched_name"
        )


class ResponseLinker(StreamJob):
    """Appends the accepted hits for agents in ``names``, and quarantines failed and unparseable responses.

    ``busy_agents`` are the expected hot keys to salt. They affect only load balancing, never the result.
    """

    inputs = ("responses",)

    def __init__(
        self, spark: SparkSession, folder: str, names: DataFrame, busy_agents: DataFrame
    ):
        super().__init__(spark, folder)
        self.names = SaltedTable(names, busy_agents, f"{folder}/names")

    @staticmethod
    def fixed_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
        return {
            "names": get_searched_names(read_table(spark, data_dir, "agents")),
            "busy_agents": find_hot_keys(
                read_table_if_present(spark, data_dir, "responses"), "agent_id"
            ),
        }

    def writer(self, responses: DataFrame) -> DataStreamWriter:
        deduplicated = deduplicate_stream(responses, "response_id")
        parsed = replies.parse_responses(
            self.names.joined_to(deduplicated, "response_id")
        )
        relevant = parsed.filter(replies.is_failure() | isnotnull("searched_name"))
        scored = score_candidates(replies.explode_hits(relevant, keep_empty=True))
        output_col = (
            when(replies.is_failure(), "set_aside")
            .when(passes(), "matches")
            .alias("output")
        )
        output_df = scored.select(
            "response_id", "hit_pos", *MATCH_COLUMNS, "status", "error_code", output_col
        )
        sink = (
            output_df.filter("output IS NOT NULL")
            .writeStream.format("parquet")
            .partitionBy("output")
        )
        return sink.option("path", f"{self.folder}/linked")

    def result(self) -> DataFrame:
        return self._output("matches").select("response_id", "hit_pos", *MATCH_COLUMNS)

    def set_aside(self) -> DataFrame:
        return self._output("set_aside").select(
            "response_id", "agent_id", "status", "error_code"
        )

    def _output(self, name: str) -> DataFrame:
        schema = f"response_id bigint, hit_pos int, {MATCH_SCHEMA}, status string, error_code string, output string"
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.folder}/linked")
            .filter(col("output") == name)
        )


class IdentityTracker(StreamJob):
    """Maintains a table of each agent's latest lookup result and its best-matching identity.

    Rows are versioned by fetch time, so late and duplicate responses are handled without streaming state.
    """

    inputs = ("responses",)
    SCHEMA = (
        "agent_id bigint, response_id bigint, status string, orcid_id string, match_confidence int, "
        "fetched_at timestamp"
    )

    def __init__(self, spark: SparkSession, folder: str, names: DataFrame):
        super().__init__(spark, folder)
        self.names = write_bucketed(names, f"{folder}/names", ["agent_id"])
        self.identities = KeyedTable(
            spark,
            f"{folder}/identities",
            self.SCHEMA,
            ["agent_id"],
            replies.RESPONSE_ORDER,
        )

    @staticmethod
    def fixed_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
        return {"names": get_searched_names(read_table(spark, data_dir, "agents"))}

    def writer(self, responses: DataFrame) -> DataStreamWriter:
        return responses.writeStream.foreachBatch(self._upsert)

    def result(self) -> DataFrame:
        return self.identities.read().drop("fetched_at")

    def _upsert(self, responses: DataFrame, batch_id: int) -> None:
        self.identities.merge(self.changes(responses), label=str(batch_id))

    def changes(self, responses: DataFrame) -> DataFrame:
        """Return the row to upsert for each agent in a batch of responses."""
        parsed = replies.parse_responses(
            replies.get_current_responses(responses).join(self.names, "agent_id")
        )
        scored = score_candidates(replies.explode_hits(parsed, keep_empty=True))
        is_link = passes() & isnotnull("orcid_id")
        links = scored.withColumns(
            {
                name: when(is_link, col(name))
                for name in ("orcid_id", "match_confidence")
            }
        )
        return top_n_per_key(
            links, ["agent_id"], [desc("match_confidence"), "orcid_id"], 1
        )


class RegistryAlerts(StreamJob):
    """Appends an alert for each upserted profile that matches one of the unmatched agent names in ``waiting``.

    Duplicates of an update share its timestamp, so deduplication only needs to read that day's alert partition.
    """

    inputs = ("registry_updates",)
    SCHEMA = (
        "update_id bigint, orcid_id string, agent_count bigint, first_agent_id bigint"
    )

    def __init__(self, spark: SparkSession, folder: str, waiting: DataFrame):
        super().__init__(spark, folder)
        self.waiting = write_bucketed(waiting, f"{folder}/waiting", ["name"])
        self.alerts = DailyLog(spark, f"{folder}/alerts", self.SCHEMA)

    @staticmethod
    def fixed_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
        agents, responses = read_tables(spark, data_dir, "agents", "responses")
        return {
            "waiting": get_unmatched_names(
                get_searched_names(agents), get_accepted_matches(agents, responses)
            )
        }

    def writer(self, updates: DataFrame) -> DataStreamWriter:
        return updates.filter("change_kind = 'upsert'").writeStream.foreachBatch(
            self._append
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _append(self, upserts: DataFrame, batch_id: int) -> None:
        batch_alerts = materialize(self.changes(upserts))
        self.alerts.append(
            batch_alerts.join(
                self.alerts.read(days_of=batch_alerts), "update_id", "left_anti"
            )
        )

    def changes(self, upserts: DataFrame) -> DataFrame:
        """Return the alerts for a batch of upserts, including the ``day`` partition column."""
        names = explode(transform(variant_slots(), lambda name: lower(name)))
        variants = upserts.select(
            "update_id",
            "orcid_id",
            to_epoch_day("changed_at").alias("day"),
            names.alias("name"),
        )
        # Join the bucketed table on distinct names, so that a name shared by many profiles is looked up only once.
        relevant_names = self.waiting.join(
            variants.select("name").distinct(), "name", "left_semi"
        )
        matches = join_skewed(variants, relevant_names, ["name"]).distinct()
        return matches.groupBy("update_id", "orcid_id", "day").agg(
            F.sum("agent_count").alias("agent_count"),
            F.min("first_agent_id").alias("first_agent_id"),
        )


def get_unmatched_names(names: DataFrame, matches: DataFrame) -> DataFrame:
    """Group unmatched agents by lower-cased name, returning the agent count and lowest agent ID for each name."""
    unmatched = names.filter("searched_name <> ''").join(
        matches, "agent_id", "left_anti"
    )
    return unmatched.groupBy(lower("searched_name").alias("name")).agg(
        count("*").alias("agent_count"), F.min("agent_id").alias("first_agent_id")
    )


@job
def stream_clean_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route every new or corrected name to the lookup queue or a reject output, as edits arrive."""
    return EditRouter.from_tables(spark, data_dir, output_dir).backfill(data_dir)


@job
def stream_link_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each incoming response for an agent that passed cleaning, and append its matches exactly once."""
    return ResponseLinker.from_tables(spark, data_dir, output_dir).backfill(data_dir)


@job
def stream_current_identity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each agent's latest lookup result and best identity. A newer failed lookup clears the identity."""
    return IdentityTracker.from_tables(spark, data_dir, output_dir).backfill(data_dir)


@job
def stream_registry_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a new or updated profile has the same name as an unmatched agent."""
    return RegistryAlerts.from_tables(spark, data_dir, output_dir).backfill(data_dir)
