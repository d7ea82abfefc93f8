"""Document fingerprints based on content-defined chunking, for measuring containment between texts.

A rolling gear hash over the last 16 bytes determines chunk boundaries, so an edit changes only the nearby chunks,
however far it shifts the remaining text. Chunking is normalised as in FastCDC (Xia et al., 2016): a boundary requires
more zero bits before the normal size and fewer after it, which keeps most chunks close to that size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    arrow_udf,
    lit,
    lower,
    lpad,
    sort_array,
    transform,
    when,
)

from namesake.llm.arrays import (
    GOLDEN_RATIO,
    get_bytes_and_offsets,
    hash_spans,
    list_array,
    splitmix64,
    iter_text_blocks,
)
from namesake.llm.frames import text_or_empty

_WINDOW = 16
_GEAR_TABLE = splitmix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO).astype(
    np.uint16
)

# Each chunk is packed into a 64-bit integer: its hash, with these low bits replaced by its length in bytes.
_LENGTH_MASK = (1 << 12) - 1


@dataclass(frozen=True)
class ChunkSizes:
    """Chunk sizes in bytes. A boundary needs ``normalisation`` more zero bits before ``normal``, and fewer after."""

    smallest: int = 16
    normal: int = 64
    largest: int = 256
    normalisation: int = 1

    def __post_init__(self):
        if not _WINDOW <= self.smallest <= self.normal <= self.largest <= _LENGTH_MASK:
            raise ValueError(
                f"chunk sizes must rise, from at least {_WINDOW} to at most {_LENGTH_MASK}"
            )
        if not 0 <= self.normalisation <= 3:
            raise ValueError("normalisation goes from 0 to 3")


DEFAULT_CHUNK_SIZES = ChunkSizes()


def with_fingerprint(
    documents: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    sizes: ChunkSizes = DEFAULT_CHUNK_SIZES,
) -> DataFrame:
    """Add ``output_col``, the sorted distinct chunk hashes of ``text_col``.

    Null or empty text has no chunks. Rows are chunked independently, so identical texts have identical fingerprints,
    duplicates are preserved and document ids are ignored.
    """

    @arrow_udf("array<bigint>")
    def content_chunks(texts: pa.Array) -> pa.Array:
        chunks = [_chunk_texts(block, sizes) for block in iter_text_blocks([texts])]
        return pa.chunked_array(chunks, pa.list_(pa.int64())).combine_chunks()

    return documents.withColumn(
        output_col, sort_array(array_distinct(content_chunks(text_or_empty(text_col))))
    )


def containment(fingerprint: Column | str, other: Column | str) -> Column:
    """Compute the fraction, from 0 to 1, of the chunks of ``fingerprint`` found in ``other``, weighted by byte length.

    An empty fingerprint is contained only in another empty one. Returns null if either input is null.
    """
    shared_bytes = _total_length(array_intersect(fingerprint, other))
    total_bytes = _total_length(fingerprint)
    return when(
        array_size(fingerprint) == 0, (array_size(other) == 0).cast("double")
    ).otherwise(shared_bytes / total_bytes)


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a hex string with 16 digits per chunk."""
    return lower(
        array_join(
            transform(fingerprint, lambda chunk: lpad(F.hex(chunk), 16, "0")), ""
        )
    )


def _total_length(chunks: Column | str) -> Column:
    return aggregate(
        chunks,
        lit(0).cast("bigint"),
        lambda acc, chunk: acc + chunk.bitwiseAND(_LENGTH_MASK),
    )


def _chunk_texts(texts: pa.Array, sizes: ChunkSizes) -> pa.ListArray:
    data, offsets = get_bytes_and_offsets(texts)
    boundaries = np.fromiter(_find_chunk_boundaries(data, offsets, sizes), np.int64)
    lengths = np.diff(boundaries)
    chunks = (
        hash_spans(data, boundaries[:-1], lengths).view(np.int64) & ~_LENGTH_MASK
        | lengths
    )
    return list_array(chunks, np.searchsorted(boundaries, offsets))


def _find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, sizes: ChunkSizes
) -> Iterator[int]:
    # Compute the rolling hash at all positions at once. Each step doubles the number of bytes it covers.
    hashes = _GEAR_TABLE.take(data)
    for span in (1, 2, 4, 8):
        hashes[span:] += hashes[:-span] << span
    # The minimum chunk size is at least the window size, so hashes at candidate boundaries never span two texts.
    threshold_bits = _WINDOW - (sizes.normal.bit_length() - 1)
    strict_matches, loose_matches = (
        (hashes < 1 << threshold_bits + sign * sizes.normalisation).tobytes()
        for sign in (-1, 1)
    )
    yield 0
    for pos, end in pairwise(offsets.tolist()):
        while pos < end:
            min_end = pos + sizes.smallest
            normal_end = pos + sizes.normal
            max_end = pos + sizes.largest
            boundary = (
                strict_matches.find(1, min_end - 1, normal_end - 1) + 1
                or loose_matches.find(1, normal_end - 1, max_end) + 1
            )
            pos = min(boundary or max_end, end)
            yield pos
