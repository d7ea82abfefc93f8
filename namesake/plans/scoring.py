"""Jobs that compute name similarity scores and classify candidates by score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode, when

from namesake.catalog import job
from namesake.functions import variants
from namesake.functions.text import trim_quotes
from namesake.operators import choices, cleaning, matching, replies
from namesake.operators.matching import MATCH_COLUMNS, SCORED_HIT_COLUMNS
from namesake.settings import MATCH_THRESHOLD, SCORE_FLOOR
from namesake.sources.csv_outputs import RunFiles
from namesake.sources.tables import read_table, read_tables
from namesake.workspace import resolve_output_folder


@job
def candidate_name(
    spark: SparkSession, data_dir: str, missing_part: str | None = None
) -> DataFrame:
    """Concatenate each profile's given and family names, omitting a missing one or filling it with ``missing_part``."""
    registry = read_table(spark, data_dir, "registry")
    return registry.select(
        "orcid_id", variants.candidate_name(missing_part).alias("name")
    )


@job
def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every name variant that a profile can be matched on, in tie-break order."""
    return matching.name_variants(read_table(spark, data_dir, "registry"))


@job
def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each name against each of its choices, using the plain similarity score that determines matches."""
    pairs = choices.explode_choices(read_table(spark, data_dir, "name_choices"))
    return choices.with_plain_score(pairs).select("query_id", "choice_pos", "score")


@job
def score_pairs_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each name against each of its choices, allowing for case, token order and partial matches."""
    scored = choices.with_weighted_scores(read_table(spark, data_dir, "name_choices"))
    return scored.select("query_id", posexplode("scores").alias("choice_pos", "score"))


@job
def top_matches(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Return the top ``limit`` choices for each name, ranked by weighted score."""
    return choices.top_matches(read_table(spark, data_dir, "name_choices"), limit)


@job
def match_candidates(
    spark: SparkSession, data_dir: str, floor: int = SCORE_FLOOR
) -> DataFrame:
    """Find the best name variant of each valid agent's current hits, nulling it if it scores below ``floor``."""
    agents, responses = read_tables(spark, data_dir, "agents", "responses")
    return matching.score_current_hits(agents, responses, floor).select(
        *SCORED_HIT_COLUMNS
    )


@job
def best_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best name variant of each current hit, with no minimum score."""
    return match_candidates(spark, data_dir, floor=0)


@job
def score_floor(
    spark: SparkSession, data_dir: str, floor: int = SCORE_FLOOR
) -> DataFrame:
    """Return each current hit's raw ``best_score`` alongside the result reported after applying ``floor``."""
    agents, responses = read_tables(spark, data_dir, "agents", "responses")
    return matching.score_current_hits(agents, responses, floor).select(
        *SCORED_HIT_COLUMNS, "best_score"
    )


@job
def split_matches(
    spark: SparkSession, data_dir: str, pass_mark: int = MATCH_THRESHOLD
) -> DataFrame:
    """Label each scored hit ``passed`` or ``failed``. A hit with a null score fails."""
    outcome = when(matching.passes(pass_mark), "passed").otherwise("failed")
    return match_candidates(spark, data_dir).withColumn("outcome", outcome)


@job
def split_unmatched(
    spark: SparkSession, data_dir: str, floor: int = SCORE_FLOOR
) -> DataFrame:
    """Score hits against the formatted names of all eligible agents, and label each ``matched`` or ``unmatched``.

    Matching is lenient: names are not rejected or stripped of punctuation, and any score of at least ``floor`` matches.
    """
    agents, responses = read_tables(spark, data_dir, "agents", "responses")
    cleaned = cleaning.with_cleaned_name(cleaning.filter_eligible_agents(agents))
    candidates = replies.get_current_candidates(
        cleaned.selectExpr("agent_id", "cleaned_name AS searched_name"), responses
    )
    unquoted_variants = variants.variant_slots(trim_quotes(variants.candidate_name()))
    scored = matching.score_candidates(candidates, floor, unquoted_variants)
    return scored.selectExpr(
        *SCORED_HIT_COLUMNS,
        "IF(match_confidence IS NULL, 'unmatched', 'matched') AS outcome"
    )


@job
def write_matches_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the accepted matches to the run's CSV output, and read the output back."""
    run_files = RunFiles(spark, resolve_output_folder(spark, output_dir))
    run_files.append_matches(
        matching.get_accepted_matches(
            *read_tables(spark, data_dir, "agents", "responses")
        )
    )
    return run_files.read_matches()


@job
def write_outcomes_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pass_mark: int = MATCH_THRESHOLD,
) -> DataFrame:
    """Append passed and failed hits to separate CSV outputs, so that failures can be inspected, and read both back."""
    run_files = RunFiles(spark, resolve_output_folder(spark, output_dir))
    run_files.append_outcomes(match_candidates(spark, data_dir), pass_mark)
    return run_files.read_outcomes().select("output_name", *MATCH_COLUMNS)
