"""A trigram inverted index, and translation of regular expressions into Boolean trigram queries.

Based on Cox, *Regular Expression Matching with a Trigram Index* (2012). Trigrams are three bytes of ASCII-lowercased
UTF-8, so one index supports both case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from namesake.llm.arrays import get_bytes_and_offsets

# Literal expansion stops beyond these limits. That makes a query less selective, but never causes false negatives.
_MAX_EXPANSIONS = 64
_MAX_CHAR_CLASS_SIZE = 8


@dataclass(frozen=True)
class Query:
    """A Boolean query: the AND (if ``needs_all``) or OR of its terms, which are trigrams or subqueries."""

    needs_all: bool
    terms: frozenset["Query | bytes"]

    def trigrams(self) -> set[bytes]:
        return set().union(
            *(
                {term} if isinstance(term, bytes) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: re.Pattern) -> Query:
    """Build a query that matches every text ``pattern`` matches. Return ``MATCH_ALL`` if no trigram is required."""
    if not pattern.flags & re.ASCII:
        raise ValueError(
            "the index folds the case of ASCII only, so the pattern needs re.ASCII"
        )
    return _sequence_query(syntax.parse(pattern.pattern, pattern.flags))


class TrigramIndex:
    """An inverted index that maps each trigram in the given queries to the sorted indices of the texts containing it."""

    def __init__(self, texts: pa.Array, queries: Iterable[Query]):
        query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
        query_codes = np.array(
            [int.from_bytes(trigram) for trigram in query_trigrams], np.int64
        )
        data, offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
        is_query_prefix = np.zeros(1 << 16, bool)
        is_query_prefix[query_codes >> 8] = True
        bigrams = data[:-2].astype(np.uint16) << 8 | data[1:-1]
        positions = np.flatnonzero(is_query_prefix.take(bigrams))
        text_codes = bigrams[positions].astype(np.int64) << 8 | data[positions + 2]
        is_query_trigram = np.isin(text_codes, query_codes)
        positions = positions[is_query_trigram]
        text_codes = text_codes[is_query_trigram]
        text_indices = np.searchsorted(offsets, positions, side="right") - 1
        entries = np.unique(
            (text_codes << 32 | text_indices)[
                positions + 3 <= offsets[text_indices + 1]
            ]
        )
        postings = np.split(
            entries & 0xFFFFFFFF, np.searchsorted(entries, query_codes << 32)
        )[1:]
        self._postings = dict(zip(query_trigrams, postings, strict=True))
        self._all_texts = np.arange(len(texts))

    def search(self, query: Query | bytes) -> np.ndarray:
        """Return the indices of the texts matching ``query``, which must be one that the index was built for."""
        if isinstance(query, bytes):
            return self._postings[query]
        postings = sorted(map(self.search, query.terms), key=len) or [self._all_texts]
        if query.needs_all:
            return reduce(
                lambda acc, posting_list: np.intersect1d(
                    acc, posting_list, assume_unique=True
                ),
                postings,
            )
        return np.unique(np.concatenate(postings))


def _sequence_query(nodes: Iterable[tuple]) -> Query:
    """Build the query for a sequence of regex nodes from the trigrams of each run that expands to literals."""
    clauses, run_literals = [], {b""}
    for node in nodes:
        expansions = _expand_node(*node)
        if expansions and (extended := _concat_expansions([run_literals, expansions])):
            run_literals = extended
        else:
            clauses += [
                _match_any_literal(run_literals),
                MATCH_ALL if expansions else _node_query(*node),
            ]
            run_literals = expansions or {b""}
    return _combine_queries(True, [*clauses, _match_any_literal(run_literals)])


def _node_query(opcode, value) -> Query:
    if opcode is syntax.BRANCH:
        return _combine_queries(False, map(_sequence_query, value[1]))
    if opcode is syntax.SUBPATTERN and not value[1] & re.UNICODE:
        return _sequence_query(value[3])
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and value[0]:
        return _sequence_query(list(value[2]) * min(value[0], 3))
    return MATCH_ALL


def _expand_node(opcode, value) -> set[bytes] | None:
    """Return every literal a regex node can match, or None if they cannot be enumerated within the limits."""
    if opcode is syntax.LITERAL:
        return {chr(value).encode(errors="surrogatepass").lower()}
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {b""}
    if opcode is syntax.RANGE and value[1] - value[0] < _MAX_CHAR_CLASS_SIZE:
        return _union_expansions(
            _expand_node(syntax.LITERAL, code_point)
            for code_point in range(value[0], value[1] + 1)
        )
    if opcode is syntax.IN:
        return _union_expansions(
            (_expand_node(*member) for member in value), _MAX_CHAR_CLASS_SIZE
        )
    if opcode is syntax.BRANCH:
        return _union_expansions(map(_expand_sequence, value[1]))
    if opcode is syntax.SUBPATTERN and not value[1] & re.UNICODE:
        return _expand_sequence(value[3])
    if (
        opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT)
        and value[1] <= _MAX_CHAR_CLASS_SIZE
    ):
        body_expansions = _expand_sequence(value[2])
        return _union_expansions(
            _concat_expansions([body_expansions] * repeats)
            for repeats in range(value[0], value[1] + 1)
        )
    return None


def _expand_sequence(nodes: Iterable[tuple]) -> set[bytes] | None:
    return _concat_expansions(_expand_node(*node) for node in nodes)


def _concat_expansions(parts: Iterable[set[bytes] | None]) -> set[bytes] | None:
    expansions = {b""}
    for part in parts:
        if part is None or len(expansions) * len(part) > _MAX_EXPANSIONS:
            return None
        expansions = {prefix + suffix for prefix in expansions for suffix in part}
    return expansions


def _union_expansions(
    alternatives: Iterable[set[bytes] | None], limit: int = _MAX_EXPANSIONS
) -> set[bytes] | None:
    alternatives = list(alternatives)
    return (
        None
        if None in alternatives or len(expansions := set().union(*alternatives)) > limit
        else expansions
    )


def _match_any_literal(literals: set[bytes]) -> Query:
    trigram_sets = (
        frozenset(literal[i : i + 3] for i in range(len(literal) - 2))
        for literal in literals
    )
    return _combine_queries(False, (Query(True, trigrams) for trigrams in trigram_sets))


def _combine_queries(needs_all: bool, queries: Iterable[Query]) -> Query:
    terms = frozenset(queries)
    if not needs_all and MATCH_ALL in terms:
        return MATCH_ALL
    terms -= {MATCH_ALL}
    return next(iter(terms)) if len(terms) == 1 else Query(needs_all, terms)
