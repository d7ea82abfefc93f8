"""Detect and redact credentials, using a trigram index to prefilter the texts that each rule scans.

The index is partitioned by document: each task indexes its own texts block by block, intersects the posting lists for
each rule's query and runs the rule on the remaining candidates. A rule with no required trigram runs on all
texts. Candidates are verified within their partition, so neither posting lists nor texts are shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from namesake.llm.arrays import iter_text_blocks
from namesake.llm.frames import text_or_empty
from namesake.llm.trigrams import Query, TrigramIndex, build_trigram_query

Span = tuple[str, int, int]

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one kind of secret.

    In each leftmost, non-overlapping match, capture ``group`` is the secret if it has at least ``min_length``
    characters. Only the secret is redacted. It is also the reported span, unless ``reports_match`` is set, in which
    case the whole match is reported.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    reports_match: bool = False

    @cached_property
    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)

    def spans(self, text: str) -> list[Span]:
        matches = (
            match
            for match in self.compiled.finditer(text)
            if len(match[self.group] or "") >= self.min_length
        )
        return [
            (self.kind, *match.span(0 if self.reports_match else self.group))
            for match in matches
        ]


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
        reports_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Credentials in other publicly documented formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    SecretRule("github", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
    SecretRule(
        "bearer", r"(?i)\bauthorization: *bearer +([\w.~+/=-]+)", group=1, min_length=16
    ),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/@]+)@", group=1, min_length=4),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) spans in zero-based code points, end exclusive.

    Spans are sorted by start, then by rule order. Spans from different rules may overlap. A null or empty
    text gets an empty array. Rows are scanned independently, so duplicates are preserved and ids are not used.
    """
    queries = {rule: build_trigram_query(rule.compiled) for rule in rules}

    @arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def secret_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_blocks(batches):
            yield pa.array(_scan_texts(texts, queries), _SPANS_TYPE)

    return documents.withColumn("secrets", secret_spans(text_or_empty()))


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace the secrets that ``find_secrets`` detects in ``text``, merging overlapping spans into one placeholder.

    For an assignment, only the value is redacted. No rows are dropped. Texts without secrets are unchanged, and null
    texts stay null.
    """
    queries = {
        replace(rule, reports_match=False): build_trigram_query(rule.compiled)
        for rule in rules
    }

    @arrow_udf("string")
    def redact_or_null(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_blocks(batches):
            texts_with_spans = zip(texts, _scan_texts(texts, queries), strict=True)
            redacted = [
                _redact_spans(text.as_py(), spans, placeholder) if spans else None
                for text, spans in texts_with_spans
            ]
            yield pa.array(redacted, pa.string())

    return documents.withColumn(
        "text", coalesce(redact_or_null(text_or_empty()), "text")
    )


def _scan_texts(texts: pa.Array, queries: dict[SecretRule, Query]) -> list[list[Span]]:
    index = TrigramIndex(texts, queries.values())
    strings = texts.to_pylist()
    spans_by_text: list[list[Span]] = [[] for _ in strings]
    for rule, query in queries.items():
        for candidate in index.search(query).tolist():
            spans_by_text[candidate] += rule.spans(strings[candidate])
    return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_text]


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    segments, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return placeholder.join([*segments, text[cursor:]])
