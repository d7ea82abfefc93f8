"""Test that paged and staged runs resumed after a failure at any point match an uninterrupted run."""

from pathlib import Path

import pytest

from namesake.plans.paged import PagedRun
from namesake.plans.staged import StagedRun, link_stage_snapshots
from namesake.sources.candidates import CandidateSource, RecordedResponses
from namesake.sources.formats import FileFormat
from namesake.sources.tables import read_table, read_tables
from tests.support import assert_same_table, compute_sql_relation, rows


class SimulatedCrash(Exception):
    pass


class FailIfCalledSource(CandidateSource):
    def enrich(self, names):
        pytest.fail("finished work was done again")


def inject_write_failure(patch, folder_name):
    """Make the next write to ``folder_name`` crash, leaving its data files without a ``_SUCCESS`` marker."""
    original_append = FileFormat.append

    def append_then_crash(self, df, path, partition_by=()):
        original_append(self, df, path, partition_by)
        if f"/{folder_name}/" in path:
            Path(path, "_SUCCESS").unlink()
            raise SimulatedCrash

    patch.setattr(FileFormat, "append", append_then_crash)


def test_paged_run_recovers_from_crash_in_each_write(
    spark, sample_data, output, monkeypatch
):
    data_dir = f"{sample_data}/sf0.01"
    agents_df, responses_df = read_tables(spark, data_dir, "agents", "responses")
    source = RecordedResponses(responses_df)
    run = PagedRun(spark, output)
    run.prepare(agents_df, batches=2)
    run.run_batch(run.open_batches()[0], source)

    for folder_name in ("rejects", "matched", "finished_pages"):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            inject_write_failure(patch, folder_name)
            PagedRun(spark, output).finish(source)
        assert rows(run.finished_pages.read(), "page_offset") == [(0,), (1000,)]

    restarted_run = PagedRun(spark, output)
    restarted_run.prepare(agents_df.filter("false"), batches=7)
    restarted_run.finish(source)
    restarted_run.finish(FailIfCalledSource())
    assert_same_table(
        restarted_run.report(), compute_sql_relation(data_dir, "link_names_paged")
    )
    assert_same_table(
        restarted_run.matches.read().fillna(""),
        compute_sql_relation(data_dir, "write_matches_csv"),
    )


def test_staged_run_reuses_complete_stages_and_recomputes_partial_ones(
    spark, sample_data, output, monkeypatch
):
    data_dir = f"{sample_data}/sf0.001"
    loaded_tables = []

    def load_table(name):
        loaded_tables.append(name)
        return read_table(spark, data_dir, name)

    def restart():
        input_loaders = lambda: load_table("agents"), lambda: RecordedResponses(
            load_table("responses")
        )
        return StagedRun(spark, output, "run-1", *input_loaders)

    for folder_name in ("enriched", "matched"):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            inject_write_failure(patch, folder_name)
            restart().report()

    assert_same_table(
        restart().report(), compute_sql_relation(data_dir, "link_stage_snapshots")
    )
    assert loaded_tables == ["agents", "responses", "responses"]


def test_new_run_replaces_previous_stage_snapshots(spark, data, output):
    link_stage_snapshots(spark, data.fill(agents=[(1, "Old", None, "Name")]), output)
    report_df = link_stage_snapshots(
        spark, data.fill(agents=[(2, "New", None, "Name")]), output
    )
    assert rows(report_df) == [(2, "New Name", "not_searched", 0, 0, None)]
