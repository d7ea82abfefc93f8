import math
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from namesake.llm import packing, queries
from namesake.llm.bpe import Vocabulary
from namesake.llm.tables import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    repartition_with_task_failures,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_SETTINGS, rows, session_settings

BYTE_VOCABULARY = Vocabulary.from_ranks({bytes([byte]): byte for byte in range(256)})
MIXED_SOURCE_DOCUMENTS = [
    (doc_id, generate_text(doc_id, 1 + doc_id % 40), None, "aabc"[doc_id % 4])
    for doc_id in range(400)
]


def reference_deficit_round_robin(totals, weights, length):
    """Run deficit round-robin sequentially and return the queue index of each output token."""
    remaining = list(totals)
    deficits = [Fraction(0)] * len(totals)
    token_queues = []
    while active_queues := [queue for queue, tokens in enumerate(remaining) if tokens]:
        for queue in active_queues:
            share = Fraction(
                weights[queue], sum(weights[other] for other in active_queues)
            )
            deficits[queue] += Fraction(math.ceil(share * length * 2**16), 2**16)
            emitted = min(remaining[queue], int(deficits[queue]))
            remaining[queue], deficits[queue] = (
                remaining[queue] - emitted,
                deficits[queue] - emitted,
            )
            token_queues += [queue] * emitted
    return token_queues


def assert_contiguous(pieces, length):
    position = 0
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        assert (piece["sequence_id"], piece["offset"]) == divmod(position, length)
        assert 0 < piece["length"] <= length - piece["offset"]
        position += piece["length"]


def get_sequence_mixtures(pieces):
    token_counts = defaultdict(Counter)
    for piece in pieces:
        token_counts[piece["sequence_id"]][piece["source"]] += piece["length"]
    return [token_counts[sequence_id] for sequence_id in range(len(token_counts))]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 150), st.integers(1, 60)), min_size=1, max_size=5
    ),
    st.integers(1, 40),
)
def test_schedule_slices_match_sequential_deficit_round_robin(queues, length):
    totals, weights = zip(*queues, strict=True)
    schedule = packing.TokenSchedule(totals, weights, length)
    token_queues = np.array(reference_deficit_round_robin(totals, weights, length))
    for queue, total in enumerate(totals):
        positions = [
            schedule.places(queue, indices).tolist()
            for indices in np.array_split(np.arange(total), 3)
            if len(indices)
        ]
        assert sum(positions, []) == np.flatnonzero(token_queues == queue).tolist()


def test_sequences_match_corpus_mixture_regardless_of_partitioning(spark):
    pieces = packing.pack_documents(
        documents(spark, MIXED_SOURCE_DOCUMENTS), BYTE_VOCABULARY, 0, 100
    ).toArrow()
    assert_contiguous(pieces.to_pylist(), 100)
    mixtures = get_sequence_mixtures(pieces.to_pylist())
    source_totals = sum(mixtures, Counter())
    for source, total in source_totals.items():
        assert all(
            abs(mixture[source] - 100 * total / source_totals.total()) < 2
            for mixture in mixtures[:-1]
        )
    with session_settings(spark, LARGE_DATA_SETTINGS):
        assert rows(
            packing.pack_documents(
                repartition_with_task_failures(
                    documents(spark, MIXED_SOURCE_DOCUMENTS[::-1])
                ),
                BYTE_VOCABULARY,
                0,
                100,
            )
        ) == rows(pieces)


def test_target_weights_apply_until_source_is_exhausted_and_unlisted_sources_come_last(
    spark,
):
    pieces = (
        packing.pack_documents(
            documents(spark, MIXED_SOURCE_DOCUMENTS),
            BYTE_VOCABULARY,
            0,
            100,
            {"a": 1, "b": 3, "absent": 9},
        )
        .toArrow()
        .to_pylist()
    )
    assert_contiguous(pieces, 100)
    mixtures = get_sequence_mixtures(pieces)
    mixtures_with_b = [mixture for mixture in mixtures if "b" in mixture]
    assert (
        mixtures_with_b[:-1]
        == [{"a": 25, "b": 75}] * (len(mixtures_with_b) - 1)
        == mixtures[: len(mixtures_with_b) - 1]
    )
    assert mixtures[len(mixtures_with_b)] == {"a": 100}
    assert mixtures[-2] == {"c": 100}


@pytest.mark.parametrize("max_sources", [1, 64])
def test_shared_queue_preserves_source_proportions(spark, max_sources):
    input_rows = [
        (doc_id, generate_text(doc_id, 30), None, f"site{doc_id % 70}")
        for doc_id in range(210)
    ]
    input_rows += [
        (210, generate_text("book", 4000), None, "books"),
        (211, generate_text("unnamed", 500), None, None),
    ]
    packed = packing.pack_documents(
        documents(spark, input_rows), BYTE_VOCABULARY, 0, 1000, max_sources=max_sources
    ).toArrow()
    pieces = packed.sort_by(
        [("sequence_id", "ascending"), ("offset", "ascending")]
    ).to_pylist()
    assert_contiguous(pieces, 1000)
    mixtures = get_sequence_mixtures(pieces)
    source_totals = sum(mixtures, Counter())
    for source, total in source_totals.items():
        # A source's round-robin turn can cross a sequence boundary by up to the sum of all sources' deficits.
        cumulative_error = np.cumsum(
            [
                mixture[source] - 1000 * total / source_totals.total()
                for mixture in mixtures[:-1]
            ]
        )
        assert np.abs(cumulative_error).max() < min(
            len(source_totals), 1000 * total / source_totals.total() + 2
        )
    ids_by_doc = defaultdict(list)
    for piece in pieces:
        assert piece["start"] == len(ids_by_doc[piece["doc_id"]])
        ids_by_doc[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    assert ids_by_doc == {
        doc_id: [*text.encode(), 0] for doc_id, text, *_ in input_rows
    }
    with session_settings(spark, LARGE_DATA_SETTINGS):
        repartitioned_df = repartition_with_task_failures(
            documents(spark, input_rows[::-1])
        )
        assert rows(
            packing.pack_documents(
                repartitioned_df, BYTE_VOCABULARY, 0, 1000, max_sources=max_sources
            )
        ) == rows(packed)


def test_packs_edge_case_rows_and_sources_beyond_max_sources(spark):
    input_df = with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    pieces = (
        packing.pack_documents(input_df, BYTE_VOCABULARY, 70_000, max_sources=1)
        .toArrow()
        .to_pylist()
    )
    assert_contiguous(pieces, 2048)
    packed_tokens = Counter(
        (piece["doc_id"], *token)
        for piece in pieces
        for token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    )
    expected_ids = (
        (doc_id, [*(text or "").encode(), 70_000])
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    )
    assert packed_tokens == Counter(
        (doc_id, *token) for doc_id, ids in expected_ids for token in enumerate(ids)
    )


@pytest.mark.parametrize(
    ("text", "last"),
    [("abcdefgéx", [169, 120, 0, 9, 9, 9, 9, 9]), ("abcdefgé", [169, 0])],
)
def test_pads_short_sequence_unless_length_is_power_of_two(spark, text, last):
    actual = rows(
        packing.assemble_sequences(
            packing.pack_documents(
                documents(spark, [(1, text)]), BYTE_VOCABULARY, 0, 8
            ),
            9,
            8,
        )
    )
    assert actual == [(0, [*b"abcdefg", 195], [8]), (1, last, [len(text) - 6])]


def test_packed_pieces_match_tokenizer_ids_on_sample_data(spark, sample_data):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILE))
    texts = rows(
        pq.read_table(f"{sample_data}/sf0.001/documents.parquet"), "doc_id", "text"
    )
    ids_by_doc = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for doc_id, text in texts
    }
    pieces = queries.packed_pieces(spark, f"{sample_data}/sf0.001").toArrow()
    packed_counts = Counter()
    assert_contiguous(pieces.to_pylist(), 2048)
    for doc_id, start, length, checksum, doc_tokens, *_ in rows(pieces):
        assert (start, doc_tokens) == (packed_counts[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(ids_by_doc[doc_id][start : start + length])
        packed_counts[doc_id] += length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
