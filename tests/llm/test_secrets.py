"""Tests for secret detection and redaction. All credentials are fake and grant no access."""

import hashlib
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from namesake.llm import queries, secrets
from namesake.llm.trigrams import MATCH_ALL, TrigramIndex, build_trigram_query
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, rows

HEX = "0123456789abcdef"
FAKE_ACCESS_KEY = "AKIA" + "MADEUP" * 2 + "00"
FAKE_PRIVATE_KEY = (
    "-----BEGIN RSA PRIVATE KEY-----\nmade-up\n-----END RSA PRIVATE KEY-----"
)
CASES = {
    f"\U0001f600 PassWord = '{HEX}'": [("assign", 2, 30), ("hex", 14, 30)],
    f"{FAKE_ACCESS_KEY} {FAKE_ACCESS_KEY[:-1]} {HEX[1:]} {HEX.upper()} {FAKE_ACCESS_KEY.lower()}": [
        ("access", 0, 18)
    ],
    'api_key":"xxxxxxxxxxxx apikey=xxxxxxxxxxx': [("assign", 0, 22)],
    "token=secret: xxxxxxxxxxxxxxxx": [],
    "toKen=xxxxxxxxxxxxxxxx": [],
    f"x {FAKE_PRIVATE_KEY}": [("private_key", 2, 2 + len(FAKE_PRIVATE_KEY))],
    "ghp_" + "X" * 36: [("github", 0, 40)],
    "xoxb-" + "X" * 10: [("slack", 0, 15)],
    "AIza" + "X" * 35: [("google", 0, 39)],
    "sk_live_" + "X" * 20: [("stripe", 0, 28)],
    "eyJXXXXXXXX.eyJXXXXXXXX." + "X" * 16: [("jwt", 0, 40)],
    "Authorization: Bearer " + "X" * 16: [("bearer", 22, 38)],
    "db://user:madeup@db.example/x http://db.example:80/a@b": [
        ("url_password", 10, 16)
    ],
}

REGEX_ATOMS = st.sampled_from(
    [
        "ab",
        "abc",
        "Bca",
        "c",
        "é",
        "[ab]",
        "[a-c]",
        "[^a]",
        ".",
        r"\b",
        "(?=a)",
        "(?!bca)",
    ]
)
REGEX_PATTERNS = st.recursive(
    REGEX_ATOMS,
    lambda subpatterns: st.builds(
        str.format,
        st.sampled_from(
            [
                "{}{}",
                "({}|{})",
                "(?:{})?{}",
                "(?:{})+{}",
                "{}({})*",
                "(?:{}){{2,3}}{}",
                "(?i:{}){}",
            ]
        ),
        subpatterns,
        subpatterns,
    ),
    max_leaves=5,
)


def candidates(pattern, texts):
    query = build_trigram_query(re.compile(pattern, re.ASCII))
    return TrigramIndex(pa.array(texts, pa.string()), [query]).search(query).tolist()


@settings(deadline=None, max_examples=300, database=None)
@given(
    REGEX_PATTERNS,
    st.lists(
        st.lists(
            st.sampled_from(["a", "ab", "abc", "Bca", "C", "é", " "]), max_size=6
        ).map("".join)
    ),
)
def test_trigram_index_has_no_false_negatives(pattern, texts):
    matching_indices = {
        index for index, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    }
    assert matching_indices <= set(candidates(pattern, texts))


def test_trigram_index_prunes_candidates_unless_no_trigram_is_required():
    texts = [
        "tok",
        "en",
        "a TOKEN",
        "oke ken tok",
        "api_key",
        "apikey",
        "api key",
        "to",
        "ken oke",
        "",
    ]
    assignment_rule, _, hex_rule = secrets.BASE_RULES
    assert candidates(assignment_rule.pattern, texts) == [2, 3, 4, 5]
    assert candidates(hex_rule.pattern, texts) == list(range(len(texts)))
    assert [
        rule.kind
        for rule in secrets.DEFAULT_RULES
        if build_trigram_query(rule.compiled) == MATCH_ALL
    ] == ["hex"]
    with pytest.raises(ValueError, match="ASCII"):
        build_trigram_query(re.compile("token"))


def test_finds_spans_for_each_secret_kind(spark):
    result_df = secrets.find_secrets(documents(spark, enumerate(CASES)))
    assert {
        row.text: list(map(tuple, row.secrets)) for row in result_df.collect()
    } == CASES
    assert "Exchange" not in get_executed_plan(result_df)


def test_redacts_secrets_and_preserves_edge_case_rows(spark):
    long_text = generate_text(0, 200_000)
    secret_rows = [
        (7, f"{long_text} {FAKE_ACCESS_KEY}"),
        (8, f"é token={HEX}-x, {HEX}!"),
    ]
    input_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCUMENTS + secret_rows)
    )
    counts_df = secrets.find_secrets(input_df).selectExpr("doc_id", "size(secrets)")
    assert rows(counts_df) == sort_rows(
        [*((row[0], 0) for row in EDGE_CASE_DOCUMENTS), (7, 1), (8, 3)]
    )
    redacted_rows = [
        (7, f"{long_text} [REDACTED]"),
        (8, "é token=[REDACTED], [REDACTED]!"),
    ]
    expected = sort_rows(row[:2] for row in EDGE_CASE_DOCUMENTS + redacted_rows)
    assert rows(secrets.redact_secrets(input_df), "doc_id", "text") == expected
    assert rows(secrets.find_secrets(documents(spark, []))) == []


def test_assignment_span_starts_at_key_but_length_check_applies_to_value(
    spark, tmp_path
):
    text = f"é password=short secret: '{HEX}'"
    pq.write_table(
        documents(spark, [(1, text)]).toArrow(), tmp_path / "documents.parquet"
    )
    spans = "assign:17:42,hex:26:42"
    digest = hashlib.sha256(spans.encode()).hexdigest()
    assert rows(queries.secret_report(spark, str(tmp_path))) == [
        (1, 1, 0, 1, digest, spans)
    ]


def test_secret_report_matches_full_scan_on_sample_data(spark, sample_data, tmp_path):
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 12),
        "access": ("(AKIA[A-Z0-9]+)", 18),
        "hex": ("([0-9a-f]+)", 16),
    }
    sample_rows = rows(
        pq.read_table(f"{sample_data}/sf0.01/documents.parquet"), "doc_id", "text"
    )
    input_rows = [*enumerate(list(CASES)[:5], -5), *sample_rows]
    expected = []
    pq.write_table(
        documents(spark, input_rows).toArrow(), tmp_path / "documents.parquet"
    )
    for doc_id, text in input_rows:
        spans_by_kind = {
            kind: [
                (kind, *match.span())
                for match in re.finditer(pattern, text)
                if len(match[1]) >= min_length
            ]
            for kind, (pattern, min_length) in rules.items()
        }
        spans = ",".join(
            ":".join(map(str, span))
            for span in sorted(
                sum(spans_by_kind.values(), []), key=lambda span: span[1]
            )
        )
        expected.append(
            (
                doc_id,
                *map(len, spans_by_kind.values()),
                hashlib.sha256(spans.encode()).hexdigest(),
                spans,
            )
        )
    assert rows(queries.secret_report(spark, str(tmp_path))) == expected
    assert all(any(row[column] for row in expected) for column in (1, 2, 3))
