"""Helpers to view Arrow columns as flat NumPy arrays and split them into blocks that bound per-task memory."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
ASCII_WHITESPACE_BYTES = list(b" \t\n\v\f\r")

# An odd hash multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def iter_block_slices(sizes: pa.Array | np.ndarray, block_size: int) -> Iterator[slice]:
    """Split rows into consecutive slices, each exceeding ``block_size`` by at most the size of its last row."""
    starts = sizes_to_offsets(np.asarray(sizes))[:-1]
    boundaries = [
        *np.flatnonzero(np.diff(starts // block_size, prepend=-1)).tolist(),
        len(starts),
    ]
    return map(slice, boundaries, boundaries[1:])


def iter_text_blocks(
    batches: Iterable[pa.Array], block_size: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Split batches of texts into blocks of about ``block_size`` bytes. The texts must not be null."""
    for texts in batches:
        yield from (
            texts[row_slice]
            for row_slice in iter_block_slices(pc.binary_length(texts), block_size)
        )


def iter_row_blocks(
    batches: Iterable[pa.RecordBatch], column: str, block_size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks that hold about ``block_size`` bytes in ``column``."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in iter_block_slices(
                pc.binary_length(batch[column]), block_size
            )
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to Arrow-style offsets: the start of each row, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element, given the row offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary column, and the row offsets into it."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``, which are in elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def translate_bytes(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Compute ``table[data]`` without first upcasting the bytes to an index dtype."""
    return np.frombuffer(bytearray(data).translate(table.tobytes()), np.uint8)


def hash_tokens(
    texts: pa.Array, byte_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all tokens, and each text's offset into those hashes.

    A token is a maximal run of bytes with the same class in ``byte_classes``. Class 0 marks delimiters.
    """
    data, offsets = get_bytes_and_offsets(texts)
    classes = translate_bytes(data, byte_classes)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(classes[boundaries[:-1]])
    starts = boundaries[token_indices]
    return hash_spans(
        data, starts, boundaries[token_indices + 1] - starts
    ), np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span by summing the hashes of its 8-byte words. Spans must not be empty."""
    words = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_words(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
        return splitmix64(
            (words[positions] << excess_bits)
            + remaining_bytes.view(np.uint64) * GOLDEN_RATIO
        )

    hashes = hash_words(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    offsets = sizes_to_offsets((lengths[long_spans] - 1) >> 3)
    span_indices = offsets_to_row_indices(offsets)
    byte_offsets = 8 * (np.arange(1, len(span_indices) + 1) - offsets[span_indices])
    tail_hashes = hash_words(
        starts[long_spans][span_indices] + byte_offsets,
        lengths[long_spans][span_indices] - byte_offsets,
    )
    hashes[long_spans] += np.add.reduceat(tail_hashes, offsets[:-1])
    return hashes


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to unsigned 64-bit values, so that every input bit affects every output bit."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ values >> shift) * np.uint64(multiplier)
    return values ^ values >> 31
