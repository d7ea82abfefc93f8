"""Longest common subsequence (LCS) lengths for an Arrow batch of string pairs.

Spark has no LCS function, and ``levenshtein`` counts a substitution as one edit whereas the name score counts
two. This implements the algorithm from Hyyrö, "Bit-Parallel LCS-length Computation Revisited" (2004), vectorised
across pairs, windows and machine words.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# These sizes bound memory usage and do not affect the result.
COMPARISONS_PER_BATCH = 1 << 21
WINDOWS_PER_STRETCH = 1024
POSITIONS_PER_BLOCK = 256

# Distinct padding values for the left and right strings, both outside the Unicode code point range.
_BEYOND_LEFT, _BEYOND_RIGHT = 0x110000, 0x110001


class Texts(NamedTuple):
    """Strings stored as spans of a shared code point buffer, so that repeats and substrings are zero-copy."""

    codes: np.ndarray
    start: np.ndarray
    length: np.ndarray

    def take(self, rows: np.ndarray) -> "Texts":
        return self._replace(start=self.start[rows], length=self.length[rows])

    def padded(self, positions: np.ndarray, fill_value: int) -> np.ndarray:
        """Return one row per string with its code points at ``positions``, padded with ``fill_value`` past its end."""
        code_points = (
            self.codes.take(self.start[:, None] + positions, mode="clip")
            if len(self.codes)
            else np.uint32(0)
        )
        return np.where(
            positions < self.length[:, None], code_points, np.uint32(fill_value)
        )


def to_code_points(strings: pa.Array) -> Texts:
    """Decode a string column into code points. Nulls become empty strings."""
    strings = strings.fill_null("")
    lengths = pc.utf8_length(strings).to_numpy().astype(np.int64)
    single_list = pa.ListArray.from_arrays([0, len(strings)], strings)
    joined = pc.binary_join(single_list, pa.scalar("", strings.type))[0].as_py()
    return Texts(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32),
        np.cumsum(lengths) - lengths,
        lengths,
    )


def ceil_log2(sizes: np.ndarray) -> np.ndarray:
    """Return the exponent of the smallest power of two greater than or equal to each size."""
    return np.frexp(np.maximum(sizes, 1) - 1)[1]


def lcs_lengths(
    left: Texts, right: Texts, window: np.ndarray | None = None
) -> np.ndarray:
    """Return the LCS length of each pair. Strings may be of any length.

    If ``window`` is given, return the maximum over all substrings of the right string with that length.
    """
    window = right.length if window is None else window
    num_chunks = (right.length - window) // WINDOWS_PER_STRETCH + 1
    pair_ids = np.repeat(
        np.arange(len(window)), num_chunks * ((left.length > 0) & (window > 0))
    )
    chunk_offsets = (
        np.arange(len(pair_ids)) - np.searchsorted(pair_ids, pair_ids)
    ) * WINDOWS_PER_STRETCH
    result = np.zeros(len(window), np.int64)
    left = left.take(pair_ids)
    window = window[pair_ids]
    num_windows = np.minimum(
        right.length[pair_ids] - window + 1 - chunk_offsets, WINDOWS_PER_STRETCH
    )
    right = Texts(
        right.codes, right.start[pair_ids] + chunk_offsets, window + num_windows - 1
    )

    bucket_keys = np.maximum(ceil_log2(left.length), 4) << 8 | ceil_log2(num_windows)
    for bucket_key in np.unique(bucket_keys).tolist():
        rows = np.flatnonzero(bucket_keys == bucket_key)
        rows = rows[np.argsort(window[rows])]
        bit_width = 1 << (bucket_key >> 8)
        num_positions = (
            min(window[rows[-1]], POSITIONS_PER_BLOCK) + num_windows[rows].max()
        )
        batch_size = max(1, COMPARISONS_PER_BATCH // (bit_width * num_positions))
        for batch_start in range(0, len(rows), batch_size):
            batch = rows[batch_start : batch_start + batch_size]
            np.maximum.at(
                result,
                pair_ids[batch],
                _max_window_lcs(
                    left.take(batch), right.take(batch), window[batch], bit_width
                ),
            )
    return result


def _max_window_lcs(
    left: Texts, right: Texts, window: np.ndarray, bit_width: int
) -> np.ndarray:
    """Return each pair's maximum LCS length over its windows. Pairs must be sorted by ascending ``window``.

    Each window uses ``bit_width`` bits, one per character of the left string.
    """
    word_dtype = np.dtype(f"<u{min(bit_width, 64) // 8}")
    left_codes = left.padded(np.arange(bit_width), _BEYOND_LEFT)[:, None]
    num_windows = (right.length - window).max() + 1
    unmatched = np.full(
        (max(1, bit_width // 64), num_windows, len(window)),
        np.iinfo(word_dtype).max,
        word_dtype,
    )
    for block_start in range(0, window[-1], POSITIONS_PER_BLOCK):
        num_steps = min(POSITIONS_PER_BLOCK, window[-1] - block_start)
        # Compute each right character's match mask once and reuse it across all windows that contain it.
        is_match = (
            left_codes
            == right.padded(
                block_start + np.arange(num_steps + num_windows - 1), _BEYOND_RIGHT
            )[:, :, None]
        )
        masks = (
            np.packbits(is_match, bitorder="little")
            .view(word_dtype)
            .reshape(*is_match.shape[:2], -1)
            .T.copy()
        )
        for step, num_finished in enumerate(
            np.searchsorted(window, block_start + np.arange(num_steps), side="right")
        ):
            bits = unmatched[:, :, num_finished:]
            matched = bits & masks[:, step : step + num_windows, num_finished:]
            bits[:] = _multiword_add(bits, matched) | (bits - matched)
    return np.bitwise_count(~unmatched).sum(axis=0, dtype=np.int64).max(axis=0)


def _multiword_add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add multiword integers whose words lie along the first axis, least significant first."""
    total = left + right
    if len(total) > 1:
        # An all-ones word propagates a carry, so the carry-in is the overflow of the nearest lower word that isn't all ones.
        lower_words = total[:-1]
        indexed_carries = np.arange(0, 2 * len(lower_words), 2, dtype=np.uint32)[
            :, None, None
        ] + (lower_words < left[:-1])
        total[1:] += np.maximum.accumulate(indexed_carries * (~lower_words != 0)) & 1
    return total
