"""Quality filtering of documents by importance resampling (DSIR).

Two bag-of-hashed-n-grams models are fitted: a *target* model on text that curators labelled good, and a *raw* model
on the whole corpus. A document's importance weight is the ratio of its probabilities under the two. Adding Gumbel
noise to the log weights and taking the top ``k`` samples without replacement in proportion to the weights (Xie et
al., *Data Selection for Language Models via Importance Resampling*, 2023).

Texts are split into folds, and each is scored out of fold, by a target model fitted on the other folds. Otherwise
label leakage would make labelled documents score higher than equally good unlabelled ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import digits, punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from namesake.llm.arrays import (
    ASCII_WHITESPACE_BYTES,
    GOLDEN_RATIO,
    hash_tokens,
    offsets_to_row_indices,
    iter_row_blocks,
)
from namesake.llm.frames import document_key, unique_column_name, text_or_empty
from namesake.operators.relational import with_row_number
from namesake.workspace import materialize

# Tokens are runs of letters (1), punctuation (2) or digits (3).
_BYTE_CLASSES = np.ones(256, np.uint8)
(
    _BYTE_CLASSES[ASCII_WHITESPACE_BYTES],
    _BYTE_CLASSES[list(punctuation.encode())],
    _BYTE_CLASSES[list(digits.encode())],
) = (0, 2, 3)

# A bag of n-grams can't detect repetition. To capture it, n-grams go to a dedicated bucket if their last token repeats
# the previous one, or ends a window of this many tokens that occurred earlier in the same text.
_REPEAT_WINDOW_TOKENS = 6

_NUM_FOLDS = 5


@dataclass(frozen=True)
class ResamplingSettings:
    """Configuration for importance resampling.

    ``keep`` is the sample size ``k``. If unset, ``k`` is the number of documents at or above the weight threshold that
    best separates good labels from bad. ``max_labels`` caps the number of labels used, which are sampled by hash;
    the raw model is always fitted on the whole corpus. Weights are normalised to a passage of ``passage_ngrams``
    n-grams to avoid length bias.
    """

    keep: int | None = None
    max_labels: int = 100_000
    bucket_bits: int = 14
    passage_ngrams: int = 256
    seed: int = 0


DEFAULT_RESAMPLING_SETTINGS = ResamplingSettings()


def resample(
    documents: DataFrame,
    labels: DataFrame,
    settings: ResamplingSettings = DEFAULT_RESAMPLING_SETTINGS,
) -> DataFrame:
    """Return each ``document`` with its ``log_weight``, noisy ``sampling_key``, ``rank`` by that key and ``keep`` flag.

    ``labels`` has a ``doc_id`` and a ``quality`` of 1 (good) or 0. Labels containing a null are ignored, and a document
    with multiple labels is good only if all of them are. If either class is missing, no threshold can be fitted, and
    by default all documents are kept.

    Null, empty or blank texts get a null weight, rank last and are never kept. Exact duplicate rows count as one
    document. The noise is a hash of the seed, id and text, so task retries are deterministic. Ties are broken
    by id, nulls first.
    """
    sampled_labels_df = _sample_labels(labels, settings)
    texts_df = documents.select(
        "doc_id", document_key().alias("document"), text_or_empty().alias("text")
    )
    fold = pmod("document.text_hash", lit(_NUM_FOLDS))
    labelled_df = texts_df.withColumn("fold", fold).join(
        broadcast(sampled_labels_df), "doc_id", "left"
    )
    log_weight = _log_weight(
        documents, _compute_log_ratios(labelled_df, settings.bucket_bits), settings
    )
    weighted_df = materialize(
        labelled_df.select("document", "is_good", log_weight.alias("log_weight"))
    )
    sample_size = settings.keep
    if sample_size is None:
        sample_size = (
            weighted_df.where(col("log_weight") >= _find_best_threshold(weighted_df))
            .select("document")
            .distinct()
            .count()
        )
    scored_df = weighted_df.select("document", "log_weight").distinct()
    scored_df = scored_df.withColumn(
        "sampling_key", col("log_weight") + _gumbel_noise(settings.seed)
    )
    ranked_df = with_row_number(scored_df, [desc("sampling_key"), "document"], "rank")
    return ranked_df.withColumn(
        "keep", (col("rank") <= sample_size) & col("log_weight").isNotNull()
    )


def filter_by_resampling(
    documents: DataFrame,
    labels: DataFrame,
    settings: ResamplingSettings = DEFAULT_RESAMPLING_SETTINGS,
) -> DataFrame:
    """Return the rows selected by ``resample``, with all columns. Duplicate rows are kept or dropped together."""
    key_column = unique_column_name(documents)
    rejected_df = (
        resample(documents, labels, settings)
        .where("NOT keep")
        .select(col("document").alias(key_column))
    )
    return documents.join(rejected_df, document_key() == col(key_column), "left_anti")


def ngram_buckets(texts: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets of the unigram and bigram ending at each token, as two rows, and each token's row index."""
    tokens, offsets = hash_tokens(texts, _BYTE_CLASSES)
    row_indices = offsets_to_row_indices(offsets)
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    ngram_hashes = [tokens]
    while len(ngram_hashes) < _REPEAT_WINDOW_TOKENS:
        prefix_hashes = np.roll(ngram_hashes[-1], 1)
        prefix_hashes[text_starts] = 1
        ngram_hashes.append(prefix_hashes * GOLDEN_RATIO + tokens)
    buckets = (np.stack(ngram_hashes[:2]) >> (64 - bucket_bits)).view(np.int64)
    repeats_previous = tokens == np.roll(tokens, 1)
    repeats_previous[text_starts] = False
    buckets[
        :,
        repeats_previous
        | pd.Index(ngram_hashes[-1] + row_indices.view(np.uint64)).duplicated(),
    ] = (
        1 << bucket_bits
    )
    return buckets, row_indices


def _sample_labels(labels: DataFrame, settings: ResamplingSettings) -> DataFrame:
    non_null_df = labels.select("doc_id", "quality").dropna()
    doc_labels_df = non_null_df.groupBy("doc_id").agg(
        (F.min("quality") >= 1).alias("is_good")
    )
    return materialize(
        doc_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(settings.max_labels)
    )


def _compute_log_ratios(labelled_df: DataFrame, bucket_bits: int) -> np.ndarray:
    """Compute the log ratio of target to raw probability for each fold and bucket."""
    texts_df = labelled_df.select(
        "text", when(col("is_good"), col("fold")).otherwise(_NUM_FOLDS).alias("part")
    )
    partial_counts_df = texts_df.mapInArrow(
        partial(_count, bucket_bits=bucket_bits), "cell bigint, uses bigint"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = _zero_counts(bucket_bits)
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    raw_counts = counts.sum(axis=0) + 1
    target_counts = counts[:_NUM_FOLDS].sum(axis=0) - counts[:_NUM_FOLDS]
    # Smooth the target model towards the raw model, so that ratios stay near 1 when labels are scarce.
    prior_weight = len(raw_counts)
    return np.log(
        (target_counts / (raw_counts / raw_counts.sum()) + prior_weight)
        / (target_counts.sum(axis=1, keepdims=True) + prior_weight)
    )


def _zero_counts(bucket_bits: int) -> np.ndarray:
    """Return a zeroed bucket count matrix with one row for each fold's target text and one for all other text."""
    return np.zeros((_NUM_FOLDS + 1, (1 << bucket_bits) + 1), np.int64)


def _count(
    batches: Iterator[pa.RecordBatch], bucket_bits: int
) -> Iterator[pa.RecordBatch]:
    counts = _zero_counts(bucket_bits)
    for block in iter_row_blocks(batches, "text"):
        buckets, row_indices = ngram_buckets(block["text"], bucket_bits)
        np.add.at(
            counts.ravel(),
            (buckets + block["part"].to_numpy()[row_indices] * counts.shape[1]).ravel(),
            1,
        )
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": nonzero_indices, "uses": counts.flat[nonzero_indices]}
    )


def _log_weight(
    documents: DataFrame, log_ratios: np.ndarray, settings: ResamplingSettings
) -> Column:
    broadcast_ratios = documents.sparkSession.sparkContext.broadcast(log_ratios)

    @arrow_udf("double")
    def mean_log_ratio(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for block in iter_row_blocks(
            (pa.record_batch(list(columns), ["text", "fold"]) for columns in batches),
            "text",
        ):
            buckets, row_indices = ngram_buckets(block["text"], settings.bucket_bits)
            ratios = broadcast_ratios.value.take(
                buckets
                + block["fold"].to_numpy()[row_indices]
                * broadcast_ratios.value.shape[1]
            )
            totals = np.bincount(row_indices, ratios.mean(axis=0), block.num_rows)
            token_counts = np.bincount(row_indices, minlength=block.num_rows)
            yield pa.array(totals / np.maximum(token_counts, 1), mask=token_counts == 0)

    return mean_log_ratio("text", "fold") * settings.passage_ngrams


def _find_best_threshold(weighted_df: DataFrame) -> float:
    """Return the midpoint between adjacent log weights that misclassifies the fewest labelled documents."""
    labelled_df = (
        weighted_df.dropna()
        .groupBy("document.doc_id", "is_good")
        .agg(F.min("log_weight").alias("log_weight"))
    )
    sample = labelled_df.toArrow()
    weights, weight_indices = np.unique(
        sample["log_weight"].to_numpy(), return_inverse=True
    )
    if len(weights) < 2:
        return -np.inf
    gains = np.cumsum(
        np.bincount(weight_indices, np.where(sample["is_good"].to_numpy(), -1, 1))
    )[:-1]
    best_index = gains.argmax()
    return (
        float(weights[best_index : best_index + 2].mean())
        if gains[best_index] > 0
        else -np.inf
    )


def _gumbel_noise(seed: int) -> Column:
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "document"), 12) + 0.5) / 2.0**52
    return -log(-log(uniform))
