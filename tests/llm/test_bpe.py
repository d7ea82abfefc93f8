import base64
import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from namesake.llm import bpe, queries
from namesake.llm.pieces import SPLIT_PATTERN, character_classes, split_pieces
from namesake.llm.tables import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, rows, table

CHARACTER_CLASSES = character_classes()
FRAGMENTS = [
    *"'''strevmld   \n\t.1aZé²東\xa0 \x85\x1c\U0001f600",
    "'ll",
    "'re",
    "<|endoftext|>",
]
ASSIGNED_TEXT = st.text(st.characters(exclude_categories=["Cn", "Cs"]))
EDGE_CASE_TEXTS = [
    *("".join(random.Random(seed).choices(FRAGMENTS, k=seed)) for seed in range(80)),
    *("a" * length for length in (1, 2, 3, 4, 5, 31, 32, 33, 511, 512, 513, 3000)),
    *(
        "".join(random.Random(length).choices("etaoinshré", k=length))
        for length in (7, 60, 400, 5000)
    ),
    " " * 1000 + "x" + "=" * 700,
    generate_text(1, 500),
]


def build_tiktoken_encoding(name):
    lines = (
        line.rpartition(b" ")
        for line in Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_rank_file(resolve_tokenizer_path(queries.RANK_FILE))


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | ASSIGNED_TEXT,
        min_size=1,
        max_size=6,
    )
)
def test_split_pieces_matches_split_pattern_regex(texts):
    pieces, offsets = split_pieces(pa.array(["skipped", *texts])[1:], CHARACTER_CLASSES)
    actual = [
        pieces[start:end].cast(pa.string()).to_pylist()
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@pytest.mark.parametrize("name", [queries.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_regardless_of_cache_state(name, monkeypatch):
    encoder = bpe.Encoder(bpe.Vocabulary.from_rank_file(resolve_tokenizer_path(name)))
    reference = build_tiktoken_encoding(name)
    for texts, cache_bytes in (
        (EDGE_CASE_TEXTS[::2], 1 << 20),
        (EDGE_CASE_TEXTS, 1 << 20),
        (EDGE_CASE_TEXTS, 0),
        ([""], 0),
    ):
        monkeypatch.setattr(bpe, "CACHE_BYTES", cache_bytes)
        assert encoder(pa.array(texts)).to_pylist() == list(
            map(reference.encode_ordinary, texts)
        )


def test_character_classes_match_tiktoken(vocabulary):
    # A character's class determines how a following contraction is split, so a wrong class changes the token IDs.
    boundaries = np.flatnonzero(np.diff(CHARACTER_CLASSES))
    texts = [
        f"a{chr(code)}'s {chr(code)}1"
        for code in sorted({*boundaries, *(boundaries + 1), *range(0x3000)})
    ]
    reference = build_tiktoken_encoding(queries.RANK_FILE)
    assert bpe.Encoder(vocabulary)(pa.array(texts)).to_pylist() == list(
        map(reference.encode_ordinary, texts)
    )


def test_tokenizer_file_ids_match_huggingface_tokenizers():
    reference = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILE))
    reference.encode_special_tokens = True
    encoder = bpe.Encoder(
        bpe.Vocabulary.from_tokenizer_file(
            resolve_tokenizer_path(queries.TOKENIZER_FILE)
        )
    )
    texts = [*EDGE_CASE_TEXTS, "".join(map(chr, range(0x800)))]
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder(pa.array(texts)).to_pylist() == expected
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.Vocabulary.from_tokenizer_file(resolve_tokenizer_path("word_bpe_49k.json"))


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"aa": 258,
        b"xyz": 259,
    }
    encoded = bpe.Encoder(bpe.Vocabulary.from_ranks(ranks))(
        pa.array(["abc", "aaa", "xyz", "xyzz"])
    )
    assert encoded.to_pylist() == [[97, 256], [258, 97], [259], [120, 121, 122, 122]]


def test_edge_case_rows_round_trip_without_shuffle(spark, vocabulary):
    reference = build_tiktoken_encoding(queries.RANK_FILE)
    input_df = with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    texts = [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_DOCUMENTS]
    expected = sort_rows(
        (doc_id, text.encode(), reference.encode_ordinary(text))
        for doc_id, text in texts
    )
    assert (
        rows(
            bpe.decode(bpe.encode(input_df, vocabulary), vocabulary),
            "doc_id",
            "decoded",
            "token_ids",
        )
        == expected
    )

    round_trip_df = bpe.round_trip(input_df, vocabulary)
    actual = rows(round_trip_df, "doc_id", "decoded", "ids")
    assert [
        (*row, np.frombuffer(ids, "<u4").tolist()) for *row, ids in actual
    ] == expected
    plan = get_executed_plan(round_trip_df)
    assert (plan.count("bpe_round_trip"), plan.count("Exchange")) == (1, 0)
    assert rows(bpe.round_trip(documents(spark, []), vocabulary)) == []


def test_unknown_ids_decode_to_null(spark, vocabulary):
    tokens_df = table(
        spark,
        "n int, token_ids array<int>",
        enumerate([None, [], [64, None], [-1], [99999], [64, 127]]),
    )
    assert [
        row[1] for row in rows(bpe.decode(tokens_df, vocabulary), "n", "decoded")
    ] == [None, b"", *[None] * 3, b"a\xc3"]


def test_token_digests_match_tiktoken_on_sample_data(spark, sample_data):
    reference = build_tiktoken_encoding(queries.RANK_FILE)
    expected = []
    for row in pq.read_table(f"{sample_data}/sf0.01/documents.parquet").to_pylist():
        ids = np.array(reference.encode_ordinary(row["text"]), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest() for data in (ids, row["text"].encode())
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert rows(queries.token_digests(spark, f"{sample_data}/sf0.01")) == sort_rows(
        expected
    )
