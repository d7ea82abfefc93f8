import numpy as np
import pytest

from namesake.llm import chunking
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, rows, table

GEAR_TABLE = chunking._GEAR_TABLE.tolist()


def reference_chunks(text, sizes=chunking.DEFAULT_CHUNK_SIZES):
    """Split text into content-defined chunks byte by byte, resetting the rolling hash at each chunk boundary."""
    chunks = []
    start = 0
    rolling_hash = 0
    data = (text or "").encode()
    for end, byte in enumerate(data, 1):
        rolling_hash = (2 * rolling_hash + GEAR_TABLE[byte]) % 2**16
        length = end - start
        zero_bits = (
            sizes.normal.bit_length()
            - 1
            + (1 if length < sizes.normal else -1) * sizes.normalisation
        )
        if (
            (length >= sizes.smallest and rolling_hash >> 16 - zero_bits == 0)
            or length == sizes.largest
            or end == len(data)
        ):
            chunks.append(data[start:end])
            start, rolling_hash = end, 0
    return chunks


def reference_containment(text, other_text):
    chunks = set(reference_chunks(text))
    other_chunks = set(reference_chunks(other_text))
    return (
        sum(map(len, chunks & other_chunks)) / sum(map(len, chunks))
        if chunks
        else float(not other_chunks)
    )


@pytest.mark.parametrize(
    "sizes", [chunking.DEFAULT_CHUNK_SIZES, chunking.ChunkSizes(20, 32, 40, 2)]
)
def test_chunks_match_bytewise_reference(spark, sizes):
    input_rows = [
        *EDGE_CASE_DOCUMENTS,
        (7, "a" * 1000),
        *((10 + length, generate_text(0, 99)[:length]) for length in range(130)),
    ]
    fingerprinted_df = chunking.with_fingerprint(
        with_conflicting_columns(documents(spark, input_rows)), sizes=sizes
    )
    actual = [
        (doc_id, sorted(chunk % 4096 for chunk in fingerprint))
        for doc_id, fingerprint in rows(fingerprinted_df, "doc_id", "fingerprint")
    ]
    assert sort_rows(actual) == sort_rows(
        (row[0], sorted(map(len, set(reference_chunks(row[1], sizes)))))
        for row in input_rows
    )
    assert rows(chunking.with_fingerprint(documents(spark, []))) == []


def test_containment_measures_shared_bytes_regardless_of_position(spark):
    text = generate_text(1, 2000)
    other_text = generate_text(2, 2000)
    cases = [
        (text, text, 1, 1),
        (text, f"shifted by some bytes {text}", 0.97, 1),
        (text, text[4000:] + text[:4000], 0.9, 0.999),
        (text, f"{other_text} {text} {other_text}", 0.95, 1),
        (f"{other_text} {text}", text, 0.45, 0.55),
        (text, other_text, 0, 0),
        (None, "", 1, 1),
        ("", text, 0, 0),
        (text, None, 0, 0),
    ]
    pairs_df = table(
        spark,
        "n int, a string, b string",
        [(index, *case[:2]) for index, case in enumerate(cases)],
    )
    fingerprinted_df = chunking.with_fingerprint(
        chunking.with_fingerprint(pairs_df, "a", "a"), "b", "b"
    )
    result_df = fingerprinted_df.select(
        "n",
        chunking.containment("a", "b"),
        chunking.fingerprint_to_hex("a"),
        chunking.fingerprint_to_hex("b"),
    )
    for (_, containment, hex_a, hex_b), (text_a, text_b, low, high) in zip(
        rows(result_df), cases, strict=True
    ):
        assert low <= containment <= high
        assert containment == pytest.approx(reference_containment(text_a, text_b))
        assert len(bytes.fromhex(hex_a)) == 8 * len(set(reference_chunks(text_a)))
        assert (hex_a == hex_b) == ((text_a or "") == (text_b or ""))
    assert "Exchange" not in get_executed_plan(result_df)


def test_normalisation_reduces_chunk_size_variance():
    text = generate_text(3, 20_000)
    std_devs = [
        np.std(
            list(map(len, reference_chunks(text, chunking.ChunkSizes(normalisation=n))))
        )
        for n in range(3)
    ]
    assert std_devs == sorted(std_devs, reverse=True)
    with pytest.raises(ValueError, match="must rise"):
        chunking.ChunkSizes(smallest=8)
