"""Command-line interface. Pass ``@file`` to read arguments from a file, one per line."""

import argparse
import inspect
import os
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from namesake import settings
from namesake.catalog import Job, get_all_jobs
from namesake.operators.collectors import only_collectors
from namesake.plans.authors import lookup_authors
from namesake.plans.linking import publish_run, run_linking
from namesake.plans.lookups import fetch_responses, fetch_worklist
from namesake.session import build_session
from namesake.sources import match_table
from namesake.sources.candidates import (
    CandidateSource,
    LiveRegistry,
    RecordedResponses,
    RegistryTable,
)
from namesake.sources.collection import scan_agents
from namesake.sources.database import DatabaseTable
from namesake.sources.formats import CSV, PARQUET
from namesake.sources.lookup import NameLookup, RateLimit, RemoteSearch
from namesake.sources.services import (
    REGISTRY_ENDPOINT,
    HttpService,
    registry_search_url,
)
from namesake.sources.tables import read_table
from namesake.sources.token_index import read_or_build_index
from namesake.streaming import linking, monitoring

ACCESS_TOKEN_VARIABLE = "NAMESAKE_ACCESS_TOKEN"
FORMATS = {"parquet": PARQUET, "csv": CSV}
LOAD_MODES = {
    "insert": match_table.insert_matches,
    "replace": match_table.replace_matches,
}
STREAMS = {
    "clean_edits": linking.EditRouter,
    "link_responses": linking.ResponseLinker,
    "current_identity": linking.IdentityTracker,
    "registry_alerts": linking.RegistryAlerts,
    "lookup_health": monitoring.LookupHealth,
    "retry_sessions": monitoring.RetrySessions,
    "edit_lookup_lag": monitoring.EditLookupLag,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(spark or build_session(options.master), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "namesake", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    link_parser = subparsers.add_parser(
        "link", help="link names to identities, with a choice of sources and rules"
    )
    _add_link_arguments(link_parser)

    run_parser = subparsers.add_parser("run", help="run any job on a folder of tables")
    job_subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in get_all_jobs().items():
        description = inspect.getdoc(job)
        _add_job_arguments(
            job_subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )

    follow_parser = subparsers.add_parser(
        "follow", help="process the files that arrive under OUTPUT_DIR/inbox/TABLE"
    )
    follow_parser.add_argument("stream", choices=STREAMS)
    _add_directory_arguments(follow_parser)
    follow_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute' (default: catch up once)",
    )
    follow_parser.set_defaults(command=_run_stream)

    lookup_parser = subparsers.add_parser(
        "lookup",
        help="ask the registry about every kept agent, for a table of responses",
    )
    _add_directory_arguments(lookup_parser)
    lookup_parser.add_argument(
        "--worklist",
        metavar="FOLDER",
        help="ask only about the names that retry_worklist stored here",
    )
    _add_search_arguments(lookup_parser)
    _add_result_arguments(lookup_parser)
    lookup_parser.set_defaults(command=_run_lookup)

    authors_parser = subparsers.add_parser(
        "lookup-authors", help="ask the scholarly catalogue about every kept agent"
    )
    _add_directory_arguments(authors_parser)
    _add_result_arguments(authors_parser)
    authors_parser.set_defaults(command=_run_author_lookup)
    return parser


def _add_directory_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--data-dir", default=".", help="the folder of input tables")
    parser.add_argument("--output-dir", required=True)


def _add_result_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="append the result here instead of showing its first rows",
    )
    parser.add_argument("--format", choices=FORMATS, default="parquet")


def _add_search_arguments(parser: argparse.ArgumentParser) -> None:
    search_group = parser.add_argument_group(
        f"searching (live calls need ${ACCESS_TOKEN_VARIABLE})"
    )
    search_group.add_argument(
        "--offset",
        type=int,
        help="hits to skip (default: 0 in a registry table, 4 in live calls)",
    )
    search_group.add_argument(
        "--rows",
        type=int,
        default=settings.FIRST_HITS.rows,
        help="hits to take for each name",
    )
    search_group.add_argument("--endpoint", default=REGISTRY_ENDPOINT)
    search_group.add_argument(
        "--calls-per-second", type=int, default=settings.CALLS_PER_SECOND
    )
    search_group.add_argument(
        "--retry-failures",
        action="store_true",
        help="ask again where a stored reply is a failure",
    )


def _add_link_arguments(parser: argparse.ArgumentParser) -> None:
    _add_directory_arguments(parser)
    parser.add_argument(
        "--run-label",
        help="the run's folder under OUTPUT_DIR (default: its starting time)",
    )

    agents_group = parser.add_argument_group("agents (default: the table in DATA_DIR)")
    source_group = agents_group.add_mutually_exclusive_group()
    source_group.add_argument(
        "--source-url",
        help="JDBC URL, with $NAMESAKE_SOURCE_USER and $NAMESAKE_SOURCE_PASSWORD",
    )
    source_group.add_argument(
        "--source-export", help="Parquet files with the database's columns"
    )
    agents_group.add_argument("--source-table", default="agent")
    agents_group.add_argument(
        "--collectors-only",
        action="store_true",
        help="skip agents without collector rows in DATA_DIR",
    )

    rules_group = parser.add_argument_group("cleaning and scoring")
    rules_group.add_argument("--titles", nargs="*", default=settings.TITLES)
    rules_group.add_argument(
        "--team-separators", nargs="*", default=settings.TEAM_SEPARATORS
    )
    rules_group.add_argument(
        "--institution-words", nargs="*", default=settings.INSTITUTION_KEYWORDS
    )
    rules_group.add_argument(
        "--keep-all-scripts",
        action="store_true",
        help="keep accented and non-Latin letters",
    )
    rules_group.add_argument(
        "--look-inside-names",
        action="store_true",
        help="find teams and institutions in longer names",
    )
    rules_group.add_argument("--floor", type=int, default=settings.SCORE_FLOOR)
    rules_group.add_argument("--pass-mark", type=int, default=settings.MATCH_THRESHOLD)

    parser.add_argument(
        "--candidates", choices=("responses", "registry", "live"), default="responses"
    )
    parser.add_argument(
        "--token-index",
        metavar="FOLDER",
        help="where registry_token_index stored its index",
    )
    _add_search_arguments(parser)

    target_group = parser.add_argument_group(
        "target table (default: Parquet files in OUTPUT_DIR/match_table)"
    )
    target_group.add_argument(
        "--target-url",
        help="JDBC URL, with $NAMESAKE_TARGET_USER and $NAMESAKE_TARGET_PASSWORD",
    )
    target_group.add_argument("--target-table", default="matches")
    target_group.add_argument("--load", choices=LOAD_MODES, default="insert")
    parser.set_defaults(command=_run_link)


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each job parameter after the Spark session and the data directory."""
    parser.add_argument("--data-dir", default=".", help="the folder of input tables")
    parameters = list(inspect.signature(job).parameters.values())[2:]
    for parameter in parameters:
        arg_type = {int: int, float: float, datetime: _parse_timestamp}.get(
            type(parameter.default), str
        )
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            flag, type=arg_type, default=parameter.default, help="default: %(default)s"
        )
    _add_result_arguments(parser)
    parser.set_defaults(
        command=_run_job,
        job=job,
        job_parameters=[parameter.name for parameter in parameters],
    )


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job_kwargs = {name: getattr(options, name) for name in options.job_parameters}
    _save_or_show(options.job(spark, options.data_dir, **job_kwargs), options)


def _run_lookup(spark: SparkSession, options: argparse.Namespace) -> None:
    remote_search = _build_remote_search(options)
    if options.worklist:
        responses_df = fetch_worklist(
            spark, options.worklist, remote_search, options.output_dir
        )
    else:
        responses_df = fetch_responses(
            read_table(spark, options.data_dir, "agents"),
            remote_search,
            options.output_dir,
        )
    _save_or_show(responses_df, options)


def _run_author_lookup(spark: SparkSession, options: argparse.Namespace) -> None:
    _save_or_show(
        lookup_authors(
            read_table(spark, options.data_dir, "agents"), output_dir=options.output_dir
        ),
        options,
    )


def _save_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        FORMATS[options.format].append(df, options.save)
    else:
        df.show(truncate=False)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    STREAMS[options.stream].from_tables(
        spark, options.data_dir, options.output_dir
    ).follow(options.every)


def _run_link(spark: SparkSession, options: argparse.Namespace) -> None:
    rules = settings.CleaningRules(
        tuple(options.titles),
        tuple(options.team_separators),
        tuple(options.institution_words),
        options.keep_all_scripts,
        options.look_inside_names,
    )
    thresholds = settings.Thresholds(options.floor, options.pass_mark)
    source = _build_candidate_source(spark, options)
    run = run_linking(
        _load_agents(spark, options),
        source,
        options.output_dir,
        rules,
        thresholds,
        options.run_label,
    )
    target = None
    if options.target_url:
        table = DatabaseTable(
            spark,
            options.target_url,
            options.target_table,
            "agent_id",
            options=_get_db_credentials("TARGET"),
        )
        target = match_table.get_database_table(table)
    publish_run(run, options.output_dir, target, LOAD_MODES[options.load])
    print(f"{run.matches.count()} matches written to {run.files.folder}")


def _load_agents(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.source_url:
        table = DatabaseTable(
            spark,
            options.source_url,
            options.source_table,
            "AgentID",
            options=_get_db_credentials("SOURCE"),
        )
        agents_df = scan_agents(spark, table)
    elif options.source_export:
        agents_df = scan_agents(spark, options.source_export)
    else:
        agents_df = read_table(spark, options.data_dir, "agents")
    if options.collectors_only:
        return only_collectors(
            agents_df, read_table(spark, options.data_dir, "collectors")
        )
    return agents_df


def _build_candidate_source(
    spark: SparkSession, options: argparse.Namespace
) -> CandidateSource:
    if options.candidates == "responses":
        return RecordedResponses(read_table(spark, options.data_dir, "responses"))
    if options.candidates == "registry":
        registry_df = read_table(spark, options.data_dir, "registry")
        token_index = read_or_build_index(registry_df, options.token_index)
        return RegistryTable(
            registry_df, token_index, _resolve_hit_window(options, settings.FIRST_HITS)
        )
    return LiveRegistry(
        NameLookup(
            spark, _build_remote_search(options), f"{options.output_dir}/replies"
        )
    )


def _build_remote_search(options: argparse.Namespace) -> RemoteSearch:
    if not (access_token := os.environ.get(ACCESS_TOKEN_VARIABLE)):
        raise SystemExit(f"live calls need an access token in ${ACCESS_TOKEN_VARIABLE}")
    build_url = partial(
        registry_search_url,
        window=_resolve_hit_window(options, settings.REQUESTED_HITS),
        endpoint=options.endpoint,
    )
    return RemoteSearch(
        HttpService(access_token),
        build_url,
        RateLimit(options.calls_per_second),
        options.retry_failures,
    )


def _resolve_hit_window(
    options: argparse.Namespace, default: settings.HitWindow
) -> settings.HitWindow:
    return settings.HitWindow(
        default.offset if options.offset is None else options.offset, options.rows
    )


def _get_db_credentials(database: str) -> dict[str, str]:
    """Read credentials from environment variables, which keeps them out of process lists and shell history."""
    env_vars = {
        option: f"NAMESAKE_{database}_{option.upper()}"
        for option in ("user", "password")
    }
    return {
        option: os.environ[env_var]
        for option, env_var in env_vars.items()
        if env_var in os.environ
    }
