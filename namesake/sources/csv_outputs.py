"""CSV outputs for curators. Each output is a folder of part files, each with its own header row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit, when

from namesake.operators.matching import MATCH_COLUMNS, MATCH_SCHEMA, passes
from namesake.settings import MATCH_THRESHOLD
from namesake.sources.formats import CSV
from namesake.sources.published import PublishedTable

# Maps each reject reason to its output name.
REJECT_OUTPUTS = {
    "title": "Failed_Filtered_FirstNameTitles",
    "team": "Failed_Filtered_CollectorTeams",
    "institution": "Failed_Filtered_Institutions",
    "short_name": "Failed_Filtered_Short_Names",
}
# Output names for candidates that pass and fail the match threshold.
PASSED_OUTPUT = "passed_fuzzymatch"
FAILED_OUTPUT = "failed_fuzzymatch"

REJECT_SCHEMA = "first_name string, middle_name string, last_name string, title string, agent_id bigint, output_name string"
DROP_LOG_SCHEMA = "agent_id bigint, name string, failure_point string"


def format_reject_rows(rejected: DataFrame) -> DataFrame:
    """Project rejected agents to the output schema, mapping each reject reason to its ``output_name``."""
    output_by_reason = create_map(
        *(lit(text) for pair in REJECT_OUTPUTS.items() for text in pair)
    )
    output_name = output_by_reason[col("reject_reason")].alias("output_name")
    return rejected.select(
        "first_name", "middle_name", "last_name", "title", "agent_id", output_name
    )


def write_drop_log(
    rejected: DataFrame, agents_without_hits: DataFrame, folder: str
) -> DataFrame:
    """Overwrite ``folder/drop_log`` with the rejected agents, append those without hits, and read it back."""
    log = PublishedTable(
        rejected.sparkSession, f"{folder}/drop_log", DROP_LOG_SCHEMA, CSV
    )
    log.replace(
        rejected.selectExpr(
            "agent_id", "searched_name AS name", "reject_reason AS failure_point"
        )
    )
    log.append(
        agents_without_hits.selectExpr(
            "agent_id", "searched_name AS name", "status AS failure_point"
        )
    )
    return log.read().fillna("")


class RunFiles:
    """The CSV outputs of one run. All writes append, and CSV doesn't distinguish nulls from empty strings."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def append_rejects(self, rejected: DataFrame) -> None:
        """Write rejected agents in a single pass, with one partition per reject reason."""
        CSV.append(
            format_reject_rows(rejected), f"{self.folder}/rejects", ["output_name"]
        )

    def append_matches(self, matches: DataFrame) -> None:
        CSV.append(matches.select(*MATCH_COLUMNS), f"{self.folder}/matched")

    def append_outcomes(
        self, scored: DataFrame, threshold: int = MATCH_THRESHOLD
    ) -> None:
        """Write passed and failed candidates to separate partitions in one pass. Empty partitions get no folder."""
        outcome = when(passes(threshold), PASSED_OUTPUT).otherwise(FAILED_OUTPUT)
        CSV.append(
            scored.select(*MATCH_COLUMNS, outcome.alias("output_name")),
            f"{self.folder}/outcomes",
            ["output_name"],
        )

    def append_without_candidates(self, agents: DataFrame) -> None:
        CSV.append(
            agents.select("agent_id", "full_name", "status"),
            f"{self.folder}/without_candidates",
        )

    def append_left_out(self, matches: DataFrame) -> None:
        """Write the matches that were rejected or skipped while loading the target table."""
        CSV.append(matches, f"{self.folder}/left_out")

    def read_rejects(self) -> DataFrame:
        return self._read("rejects", REJECT_SCHEMA)

    def read_matches(self) -> DataFrame:
        return self._read("matched", MATCH_SCHEMA)

    def read_outcomes(self) -> DataFrame:
        return self._read("outcomes", f"{MATCH_SCHEMA}, output_name string")

    def read_without_candidates(self) -> DataFrame:
        return self._read(
            "without_candidates", "agent_id bigint, full_name string, status string"
        )

    def _read(self, output: str, schema: str) -> DataFrame:
        return CSV.reader(self.spark, schema).load(f"{self.folder}/{output}").fillna("")
