"""Test lookups against fake services that record their calls to files and never use the network."""

import io
import json
import sys
import time
import urllib.error
import urllib.request
import uuid
from dataclasses import replace
from functools import partial
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark import cloudpickle

from namesake.operators.matching import get_accepted_matches
from namesake.plans.authors import lookup_authors
from namesake.plans.linking import link_names_live
from namesake.plans.lookups import (
    fetch_responses,
    fetch_worklist,
    lookup_rate_audit,
    lookup_registry,
    retry_worklist,
)
from namesake.settings import HitWindow
from namesake.sources import lookup
from namesake.sources.lookup import NameLookup, RateLimit, RemoteSearch
from namesake.sources.services import (
    HttpService,
    Reply,
    author_search_url,
    registry_search_url,
)
from tests.support import at, body, hit, rows, table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NAMES_SCHEMA = "agent_id bigint, searched_name string"
# Dummy token used only in these tests.
ACCESS_TOKEN = "not-a-real-token"


class FakeRegistry:
    def __init__(self, folder: Path, answers):
        self.folder = folder
        self.answers = answers

    def __call__(self, url):
        (name,) = parse_qs(urlsplit(url).query, keep_blank_values=True)["q"]
        (self.folder / f"{uuid.uuid4().hex}.call").write_text(
            json.dumps([time.time(), name])
        )
        return self.answers[name]

    def calls(self):
        return sorted(
            json.loads(path.read_text()) for path in self.folder.glob("*.call")
        )

    def asked(self):
        return sorted(name for _, name in self.calls())


def test_each_name_is_requested_once_and_failures_are_cached(spark, tmp_path, output):
    special_name = "A&rows=9 #é+\n"
    service = FakeRegistry(
        tmp_path, {special_name: Reply("{}", None), "": Reply("busy", "429")}
    )
    remote = RemoteSearch(service, rate_limit=None)
    names_df = table(
        spark,
        NAMES_SCHEMA,
        [(1, special_name), (2, special_name), (3, ""), (4, "Unreachable")],
    )
    expected = [
        (1, "{}", None),
        (2, "{}", None),
        (3, "busy", "429"),
        (4, None, "unknown_error"),
    ]

    enriched_df = NameLookup(spark, remote, output).enrich(names_df)
    restarted_df = NameLookup(spark, remote, output).enrich(names_df)
    for result_df in (enriched_df, enriched_df, restarted_df):
        assert rows(result_df, "agent_id", "body", "error_code") == expected
    assert service.asked() == ["", special_name, "Unreachable"]

    service.answers["Unreachable"] = Reply("{}", None)
    retried_df = NameLookup(spark, replace(remote, retry_failures=True), output).enrich(
        names_df
    )
    assert rows(retried_df, "agent_id", "body", "error_code") == [
        *expected[:3],
        (4, "{}", None),
    ]
    assert service.asked() == ["", "", special_name, "Unreachable", "Unreachable"]


def test_cached_replies_are_not_reused_for_different_hit_window(spark, output):
    names_df = table(spark, NAMES_SCHEMA, [(1, "Ann")])
    for window in (HitWindow(4, 6), HitWindow(0, 6)):
        build_url = partial(registry_search_url, window=window)
        echo_search = RemoteSearch(
            lambda url: Reply(url, None), build_url, rate_limit=None
        )
        assert rows(
            NameLookup(spark, echo_search, output).enrich(names_df), "body"
        ) == [(build_url("Ann"),)]


def test_rate_limit_holds_across_tasks_and_restarts(
    spark, tmp_path, output, monkeypatch
):
    replies_by_name = {f"Name {i:02}": Reply("{}", None) for i in range(60)}
    service = FakeRegistry(tmp_path, replies_by_name)
    remote = RemoteSearch(
        service,
        rate_limit=RateLimit(calls_per_second=20, max_tasks=3, seconds_between_saves=2),
    )
    names_df = table(spark, NAMES_SCHEMA, enumerate(replies_by_name))

    interrupted_lookup = NameLookup(spark, remote, output)
    original_append = interrupted_lookup.log.append

    def append_then_interrupt(replies):
        original_append(replies)
        raise InterruptedError

    monkeypatch.setattr(interrupted_lookup.log, "append", append_then_interrupt)
    with pytest.raises(InterruptedError):
        interrupted_lookup.fetch(names_df)
    assert 0 < len(service.asked()) < len(replies_by_name)

    NameLookup(spark, remote, output).fetch(names_df)
    assert service.asked() == list(replies_by_name)
    call_times = [called_at for called_at, _ in service.calls()]
    assert all(
        later - earlier >= 0.98
        for earlier, later in zip(call_times, call_times[20:], strict=False)
    )


def test_live_run_links_agents_sharing_a_name_with_one_request(spark, tmp_path, output):
    service = FakeRegistry(
        tmp_path, {"Ann Lee": Reply(body(hit("id-1", "Ann", "Lee")), None)}
    )
    agents_df = table(
        spark,
        "agents",
        [(1, "Ann", None, "Lee"), (2, "Ann.", "", "Lee"), (3, "A.", None, "Lee")],
    )
    matches_df = link_names_live(agents_df, RemoteSearch(service), output)
    assert rows(matches_df, "agent_id", "orcid_id") == [(1, "id-1"), (2, "id-1")]

    responses_df = fetch_responses(agents_df, RemoteSearch(service), output)
    assert responses_df.dtypes == table(spark, "responses", []).dtypes
    assert rows(get_accepted_matches(agents_df, responses_df).drop("hit_pos")) == rows(
        matches_df
    )
    enriched_df = lookup_registry(agents_df, RemoteSearch(service), output)
    assert rows(enriched_df) == [
        (agent_id, "Ann Lee", *service.answers["Ann Lee"]) for agent_id in (1, 2)
    ]
    assert service.asked() == ["Ann Lee"]


def test_stored_worklist_retries_malformed_replies(spark, data, tmp_path, output):
    service = FakeRegistry(
        tmp_path, {"Ann Lee": Reply("<html>", None), "Bo Lee": Reply("{}", None)}
    )
    remote = RemoteSearch(service, rate_limit=None)
    agents = [(1, "Ann", None, "Lee"), (2, "Bo", None, "Lee")]
    responses = rows(fetch_responses(table(spark, "agents", agents), remote, output))
    data.fill(
        agents=[*agents, (3, "Cy", None, "Lee")],
        responses=[*responses, (1, 3, at(), "{}")],
    )
    retry_worklist(spark, data.path, output)

    service.answers["Ann Lee"] = Reply("{}", None)
    assert rows(
        fetch_worklist(spark, f"{output}/retry_worklist", remote, output),
        "agent_id",
        "body",
    ) == [(1, "{}")]
    assert service.asked() == ["Ann Lee", "Ann Lee", "Bo Lee"]


def test_throttled_task_backs_off_and_each_request_is_audited_once(
    spark, data, tmp_path, output
):
    service = FakeRegistry(
        tmp_path, {"Ann Lee": Reply("busy", "429"), "Bo Lee": Reply("{}", None)}
    )
    remote = RemoteSearch(service, rate_limit=RateLimit(back_off_seconds=(0.3, 0.6)))
    agents_df = table(
        spark,
        "agents",
        [
            (agent_id, "Bo" if agent_id else "Ann", None, "Lee")
            for agent_id in range(31)
        ],
    )
    assert fetch_responses(agents_df, remote, output).count() == 31
    first, second, third = (
        called_at for called_at, name in service.calls() if name == "Ann Lee"
    )
    assert second - first > 0.29 and third - second > 0.59
    audit_df = lookup_rate_audit(spark, data.path, call_log=f"{output}/replies")
    assert rows(
        audit_df.groupBy().sum("call_count", "throttled_calls", "excess_calls")
    ) == [(4, 3, 0)]


def test_expired_token_aborts_run_and_leaves_names_pending(spark, tmp_path, output):
    names = [f"Name {i}" for i in range(10)]
    service = FakeRegistry(
        tmp_path,
        {name: Reply("{}", None if name < "Name 2" else "401") for name in names},
    )
    name_lookup = NameLookup(
        spark, RemoteSearch(service, rate_limit=RateLimit(100, max_tasks=1)), output
    )
    with pytest.raises(PermissionError, match="access token"):
        name_lookup.fetch(table(spark, NAMES_SCHEMA, enumerate(names)))
    assert service.asked() == names[:5]

    service.answers = dict.fromkeys(names, Reply("{}", None))
    assert (
        rows(
            name_lookup.enrich(table(spark, NAMES_SCHEMA, enumerate(names))),
            "error_code",
        )
        == [(None,)] * 10
    )
    assert service.asked() == sorted(names + names[2:5])


def test_name_batches_read_disjoint_files(spark):
    batches = list(
        lookup._split_into_batches(
            spark.range(100).selectExpr("string(id) AS searched_name"), 4
        )
    )
    files = [path for batch in batches for path in batch.inputFiles()]
    assert len(files) == len(set(files)) == 4
    assert sorted(int(name) for batch in batches for (name,) in rows(batch)) == list(
        range(100)
    )


def test_author_lookup_preserves_catalogue_order(spark, output):
    def fake_catalogue(url):
        payload = json.dumps({"results": [{"id": "a-2"}, {"id": "a-1"}]})
        return Reply(payload, None if url.endswith("Ann%20Lee") else "503")

    agents_df = table(
        spark, "agents", [(1, "Ann", None, "Lee"), (2, "Bo", None, "Lee")]
    )
    authors_df = lookup_authors(
        agents_df, RemoteSearch(fake_catalogue, author_search_url, None), output
    )
    assert rows(authors_df, "agent_id", "hit_rank", "failure", "author_id") == [
        (1, 1, None, "a-2"),
        (1, 2, None, "a-1"),
        (2, 0, "bad_status", None),
    ]


def test_search_url_includes_encoded_name_and_hit_window():
    assert registry_search_url("Zoë & Bo").endswith(
        "?q=Zo%C3%AB%20%26%20Bo&start=4&rows=6"
    )
    assert (
        registry_search_url("", HitWindow(0, 10), "https://x.example")
        == "https://x.example?q=&start=0&rows=10"
    )


def test_access_token_is_sent_but_redacted_from_replies_and_repr(monkeypatch):
    def fake_urlopen(request, timeout):
        assert timeout > 0
        assert request.get_header("Authorization") == f"Bearer {ACCESS_TOKEN}"
        if request.full_url.endswith("refused"):
            raise urllib.error.HTTPError(
                request.full_url,
                401,
                "",
                None,
                io.BytesIO(f"bad: {ACCESS_TOKEN}".encode()),
            )
        return io.BytesIO("Zoë".encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    service = HttpService(ACCESS_TOKEN)
    assert service("https://x.example/answered") == ("Zoë", None)
    assert service("https://x.example/refused") == ("bad: [access token]", "401")
    assert ACCESS_TOKEN not in repr(RemoteSearch(service))
