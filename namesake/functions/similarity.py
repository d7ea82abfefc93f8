"""Arrow UDFs that score name similarity from 0 to 100.

The plain score is the normalised indel similarity: the percentage of both names' characters that are in their
longest common subsequence. It is sensitive to case, accents and word order. Two empty names score 100, and a
null scores 0 against anything.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, StructType

from namesake.functions.subsequence import Texts, to_code_points, lcs_lengths

BEST_CHOICE_SCHEMA = StructType().add("slot", IntegerType()).add("score", IntegerType())

# Weights for token-based matches, partial matches, and partial matches against a much longer name.
TOKEN_WEIGHT = 0.95
PARTIAL_WEIGHT = 0.9
LONG_PARTIAL_WEIGHT = 0.6
# Length ratio thresholds for switching to partial matching and for applying LONG_PARTIAL_WEIGHT.
PARTIAL_LENGTH_RATIO = 1.5
LONG_PARTIAL_LENGTH_RATIO = 8
TOKEN_COMPARISON_PAIRS = (
    ("our_words", "their_words"),
    ("shared", "our_set"),
    ("shared", "their_set"),
    ("our_set", "their_set"),
)


@arrow_udf(IntegerType())
def plain_score(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the normalised indel similarity of two names."""
    scores = _indel_scores(to_code_points(left), to_code_points(right))
    return pa.array(scores * (_is_not_null(left) & _is_not_null(right)))


@arrow_udf(ArrayType(IntegerType()))
def weighted_scores(form_lists: pa.Array) -> pa.Array:
    """Score each name pair in a list as the maximum of several comparisons, weighting the more lenient ones lower.

    Compares the normalised names, their sorted tokens, and their shared tokens with and without each side's
    remaining tokens. Names of very different lengths are compared using the best-matching substring of the longer one.
    """
    get_field = form_lists.flatten().field
    lengths = np.sort(
        [pc.utf8_length(get_field(side)) for side in ("ours", "theirs")], axis=0
    )
    length_ratio = lengths[1] / np.maximum(lengths[0], 1)
    use_partial = length_ratio >= PARTIAL_LENGTH_RATIO
    weight = np.select(
        [length_ratio > LONG_PARTIAL_LENGTH_RATIO, use_partial],
        [LONG_PARTIAL_WEIGHT, PARTIAL_WEIGHT],
        1.0,
    )
    full_scores = _full_or_partial_scores(
        get_field("ours"), get_field("theirs"), np.zeros_like(use_partial)
    )
    partial_scores = _full_or_partial_scores(
        pc.if_else(use_partial, get_field("ours"), ""), get_field("theirs"), use_partial
    )
    token_scores = np.max(
        [
            _full_or_partial_scores(get_field(left), get_field(right), use_partial)
            for left, right in TOKEN_COMPARISON_PAIRS
        ],
        axis=0,
    )
    best_scores = np.rint(
        np.max(
            [
                full_scores,
                partial_scores * weight,
                token_scores * TOKEN_WEIGHT * weight,
            ],
            axis=0,
        )
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        np.searchsorted(
            _parent_row_indices(form_lists), np.arange(len(form_lists) + 1)
        ),
        best_scores,
    )


@arrow_udf(BEST_CHOICE_SCHEMA)
def best_choice(name: pa.Array, choices: pa.Array) -> pa.Array:
    """Return the index and plain score of the choice most similar to a name.

    Ties go to the first choice. Null choices are ignored; if there are no non-null choices, both fields are null.
    """
    parent_rows = _parent_row_indices(choices)
    scores = _indel_scores(
        to_code_points(name).take(parent_rows), to_code_points(choices.flatten())
    )
    return _best_choice_per_row(
        choices, parent_rows, scores * _is_not_null(name)[parent_rows]
    )


@arrow_udf(BEST_CHOICE_SCHEMA)
def best_folded_choice(name: pa.Array, choices: pa.Array) -> pa.Array:
    """Like ``best_choice``, but ignore case, accents and punctuation. A name that normalises to empty scores 0."""
    parent_rows = _parent_row_indices(choices)
    normalised = to_code_points(_normalise_names(name)).take(parent_rows)
    scores = _indel_scores(
        normalised, to_code_points(_normalise_names(choices.flatten()))
    )
    return _best_choice_per_row(choices, parent_rows, scores * (normalised.length > 0))


def _indel_scores(
    left: Texts, right: Texts, window: np.ndarray | None = None
) -> np.ndarray:
    total_length = left.length + (right.length if window is None else window)
    distance = total_length - 2 * lcs_lengths(left, right, window)
    return np.rint(100 * (1 - distance / np.maximum(total_length, 1))).astype(np.int32)


def _full_or_partial_scores(
    left: pa.Array, right: pa.Array, use_partial: np.ndarray
) -> np.ndarray:
    """Return the plain score, or the best partial score for rows where ``use_partial`` is set.

    A partial score compares the shorter name with an equal-length substring of the longer one. Empty names score 0.
    """
    left_is_shorter = pc.less_equal(pc.utf8_length(left), pc.utf8_length(right))
    shorter = to_code_points(pc.if_else(left_is_shorter, left, right))
    longer = to_code_points(pc.if_else(left_is_shorter, right, left))
    return _indel_scores(
        shorter, longer, np.where(use_partial, shorter.length, longer.length)
    ) * (shorter.length > 0)


def _is_not_null(values: pa.Array) -> np.ndarray:
    return values.is_valid().to_numpy(zero_copy_only=False)


def _parent_row_indices(lists: pa.Array) -> np.ndarray:
    """Return the parent row index of each element in the flattened lists."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def _best_choice_per_row(
    choices: pa.Array, parent_rows: np.ndarray, scores: np.ndarray
) -> pa.Array:
    """Select each row's best choice by maximising a packed key: the score first, then the reversed index."""
    radix = len(parent_rows) + 1
    choice_index = np.arange(len(parent_rows)) - np.searchsorted(
        parent_rows, parent_rows
    )
    is_valid = _is_not_null(choices.flatten())
    best_keys = np.full(len(choices), -1)
    np.maximum.at(
        best_keys,
        parent_rows[is_valid],
        (scores.astype(np.int64) * radix + radix - 1 - choice_index)[is_valid],
    )
    fields = [
        pa.array(values, pa.int32(), mask=best_keys < 0)
        for values in (radix - 1 - best_keys % radix, best_keys // radix)
    ]
    return pa.StructArray.from_arrays(fields, BEST_CHOICE_SCHEMA.names)


def _normalise_names(names: pa.Array) -> pa.Array:
    """Normalise names to lower-case, unaccented alphanumeric words. Done here because Spark can't decompose accents."""
    encoded = names.fill_null("").dictionary_encode()
    decomposed = pc.utf8_normalize(encoded.dictionary, "NFD")
    stripped = pc.replace_substring_regex(
        decomposed, r"[^\p{L}\p{N}\p{Z}\t-\r\x{85}]", ""
    )
    normalised = [
        " ".join(name.lower().split())
        for name in stripped.to_numpy(zero_copy_only=False)
    ]
    return pa.array(normalised, pa.string()).take(encoded.indices)
