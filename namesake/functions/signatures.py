"""Hash signatures that similar names share, used as join keys to avoid an all-pairs comparison."""

from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    call_function,
    flatten,
    floor,
    lit,
    log,
    regexp_extract_all,
    sequence,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType

from namesake.functions.subsequence import Texts, to_code_points
from namesake.functions.text import ColumnOrName, char_ngrams

# Each additional edit doubles the number of covering signatures.
MAX_COVERED_EDITS = 8
# Characters whose code points are equal modulo this value are always kept or masked together.
CHARACTER_CLASSES = 128
# Latin letters in descending order of frequency in personal names.
LETTERS_BY_FREQUENCY = "aeinorlstmdhukcgbyvpwfzjxq"


def covering_signatures(name: ColumnOrName, edits_per_character: float) -> Column:
    """Hash a name with different halves of the alphabet masked out. Similar names always share a signature.

    Names are similar if they differ by no more insertions and deletions than ``edits_per_character`` allows for the
    shorter one, up to ``MAX_COVERED_EDITS``. Each character has a bit vector, and signature u masks those whose vector
    is orthogonal to u. Any k vectors of k + 1 bits have such a u in common, which masks all the edits and leaves
    identical strings. See Pagh, "Locality-sensitive Hashing without False Negatives" (2016).
    """
    masks = _build_signature_masks()

    def compute_signatures(names: Texts) -> tuple[np.ndarray, np.ndarray]:
        counts = (
            2
            << np.minimum(names.length * edits_per_character, MAX_COVERED_EDITS).astype(
                np.int64
            )
        ) - 1
        offsets = np.cumsum(counts) - counts
        result = np.empty(counts.sum(), np.uint64)
        for length in np.unique(names.length):
            rows = np.flatnonzero(names.length == length)
            count = counts[rows[0]]
            hashes = np.tile(_splitmix64(-1 - np.arange(count)), (len(rows), 1))
            for position in range(length):
                codes = names.codes[names.start[rows] + position]
                updated_hashes = (
                    hashes * np.uint64(0x9E3779B97F4A7C15) + _splitmix64(codes)[:, None]
                )
                hashes = np.where(
                    masks[codes % CHARACTER_CLASSES, :count], updated_hashes, hashes
                )
            result[offsets[rows, None] + np.arange(count)] = hashes
        return counts, result

    return _hash_array_column(name, compute_signatures)


def segment_signatures(
    name: ColumnOrName, width: int, edits_per_character: float
) -> tuple[Column, Column]:
    """Return the hashes of a name's non-overlapping segments and of all its n-grams of the same width.

    If a name has more segments than edits, at least one segment appears among the n-grams of any similar name. The
    hashes also include a length bucket, sized so that similar names are at most one bucket apart.
    """
    length_bucket = floor(log(1 + edits_per_character, F.length(name)))

    def hash_substrings(substrings: Column, buckets: Column) -> Column:
        return flatten(
            transform(
                buckets,
                lambda bucket: transform(
                    substrings, lambda text: xxhash64(bucket, text)
                ),
            )
        )

    segments = array_distinct(regexp_extract_all(name, lit(f"(?s).{{{width}}}"), 0))
    neighbouring_buckets = sequence(length_bucket - 1, length_bucket + 1)
    return hash_substrings(segments, neighbouring_buckets), hash_substrings(
        char_ngrams(name, width), array(length_bucket)
    )


def set_fingerprint(elements: Column) -> Column:
    """Return an array holding a single 64-bit fingerprint, in which each set element flips one bit."""

    def flip_bit(bits: Column, element: Column) -> Column:
        return bits.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("bigint"), F.hash(element))
        )

    return array(aggregate(elements, lit(0).cast("bigint"), flip_bit))


def letter_fingerprint(name: ColumnOrName, num_words: int) -> Column:
    """Return a fingerprint of ``num_words`` 64-bit words, in which each character flips one bit.

    A single insertion or deletion changes exactly one bit.
    """

    def compute_fingerprints(names: Texts) -> tuple[np.ndarray, np.ndarray]:
        row_ids = np.repeat(np.arange(len(names.length)), names.length)
        sorted_keys = np.sort(row_ids << 32 | names.codes)
        occurrence = np.arange(len(sorted_keys)) - np.searchsorted(
            sorted_keys, sorted_keys
        )
        bit_index = (
            _splitmix64(occurrence << 32 | sorted_keys & 0xFFFFFFFF) % (64 * num_words)
        ).astype(np.int64)
        result = np.zeros(len(names.length) * num_words, np.int64)
        np.bitwise_xor.at(
            result, row_ids * num_words + bit_index // 64, 1 << bit_index % 64
        )
        return np.full(len(names.length), num_words), result

    return _hash_array_column(name, compute_fingerprints)


def minhash_bands(name: ColumnOrName, num_bands: int, hashes_per_band: int) -> Column:
    """Return one hash per MinHash LSH band over a name's trigrams. Requires at least three characters.

    Names whose trigrams have Jaccard similarity s collide in a band with probability s ** hashes_per_band.
    """

    def compute_band_hashes(names: Texts) -> tuple[np.ndarray, np.ndarray]:
        trigram_counts = names.length - 2
        offsets = np.cumsum(trigram_counts) - trigram_counts
        positions = np.arange(trigram_counts.sum()) + np.repeat(
            names.start - offsets, trigram_counts
        )
        codes = names.codes.astype(np.int64)
        trigram_hashes = _splitmix64(
            codes[positions] << 42 | codes[positions + 1] << 21 | codes[positions + 2]
        )
        multipliers = (
            _splitmix64(1 + np.arange(num_bands * hashes_per_band)).reshape(
                num_bands, -1
            )
            | 1
        )
        result = np.zeros((num_bands, len(trigram_counts)), np.uint64)
        for band, band_multipliers in enumerate(multipliers):
            for multiplier in band_multipliers:
                result[band] += np.minimum.reduceat(
                    trigram_hashes * multiplier, offsets
                )
        return np.full(len(trigram_counts), num_bands), result.T.ravel()

    return _hash_array_column(name, compute_band_hashes)


@cache
def _build_signature_masks() -> np.ndarray:
    """Build a boolean matrix that marks which signatures include each character class.

    Any choice of vectors finds all similar pairs, but a signature that masks most common letters yields many false
    positives. So each letter is greedily assigned the vector that includes it in the least selective signatures so far.
    """
    vectors = np.arange(1, 2 << MAX_COVERED_EDITS)
    candidate_masks = np.bitwise_count(vectors[:, None] & vectors) % 2 == 1
    # Weight the first signatures highest, because only long names use the later ones.
    weights = 1 / np.maximum(2 ** np.floor(np.log2(vectors)), 8) ** 2
    masks = np.empty((CHARACTER_CLASSES, len(vectors)), bool)
    letters = (LETTERS_BY_FREQUENCY + LETTERS_BY_FREQUENCY.upper()).encode()
    for char_class in dict.fromkeys([*letters, *range(CHARACTER_CLASSES)]):
        masks[char_class] = candidate_masks[
            np.argmax((candidate_masks * weights).sum(axis=1))
        ]
        weights[masks[char_class]] *= 0.4
    return masks


def _hash_array_column(
    name: ColumnOrName, hash_fn: Callable[[Texts], tuple[np.ndarray, np.ndarray]]
) -> Column:
    """Build an array column from ``hash_fn``, which returns the hash count per name and a flat array of hashes."""

    @arrow_udf(ArrayType(LongType()))
    def name_hashes(names: pa.Array) -> pa.Array:
        counts, hashes = hash_fn(to_code_points(names))
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(counts)), hashes.view(np.int64)
        )

    return name_hashes(name)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, which spreads similar integers over all 64 bits."""
    values = values.astype(np.uint64)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
