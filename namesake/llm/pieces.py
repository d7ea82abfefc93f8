"""Vectorised pre-tokenisation: split a batch of texts into the pieces that byte-level vocabularies are trained on."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from namesake.llm.arrays import binary_array, get_bytes_and_offsets, translate_bytes

# Matches contractions, letters, digits, punctuation and other symbols, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_SIGN, _LETTER, _DIGIT, _SPACE = range(4)


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to ``SPLIT_PATTERN`` character class, using Arrow's Unicode tables."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    characters = pa.array(code_points.view("<U1"))
    class_masks = {
        _LETTER: pc.utf8_is_alpha(characters),
        _DIGIT: pc.utf8_is_numeric(characters),
        _SPACE: pc.match_substring_regex(characters, r"[\p{Z}\t-\r\x{85}]"),
    }
    return np.select(
        list(map(np.asarray, class_masks.values())), list(class_masks), _SIGN
    ).astype(np.uint8)


def split_pieces(
    texts: pa.Array, class_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the ``SPLIT_PATTERN`` matches of all texts as one binary array, and each text's offset into that array."""
    data, offsets = get_bytes_and_offsets(texts)
    byte_classes = _byte_classes(data, class_table)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    is_split = is_text_boundary.copy()
    is_split[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last character of a whitespace run if more text follows. An ASCII space then prefixes the next piece.
    is_whitespace = byte_classes == _SPACE
    is_whitespace_end = (
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
    )
    is_prefix_space = is_whitespace_end & (data[:-1] == ord(" "))
    is_split[1:-1] &= ~is_prefix_space
    is_split[:-2] |= is_prefix_space
    other_whitespace_indices = np.flatnonzero(is_whitespace_end & ~is_prefix_space)
    while (
        is_continuation := _is_continuation_byte(data[other_whitespace_indices])
    ).any():
        other_whitespace_indices -= is_continuation
    is_split[other_whitespace_indices] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
    for contraction in _CONTRACTIONS:
        starts = apostrophes
        for step, letter in enumerate(contraction[1:], 1):
            starts = starts[~is_text_boundary[starts + step]]
            starts = starts[data[starts + step] == letter]
        is_split[starts + 1], is_split[starts + len(contraction)] = False, True

    piece_offsets = np.flatnonzero(is_split)
    return binary_array(data, piece_offsets), np.searchsorted(piece_offsets, offsets)


def _byte_classes(data: np.ndarray, class_table: np.ndarray) -> np.ndarray:
    """Return, for each UTF-8 byte, the class of the character it belongs to."""
    byte_classes = translate_bytes(data, class_table[:256])
    non_ascii_indices = np.flatnonzero(data > 127)
    code_points = np.frombuffer(
        data[non_ascii_indices].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    byte_classes[non_ascii_indices] = class_table[code_points][
        np.cumsum(~_is_continuation_byte(data[non_ascii_indices])) - 1
    ]
    return byte_classes


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data >> 6 == 0b10
