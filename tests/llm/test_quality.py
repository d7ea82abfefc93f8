import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from namesake.llm import quality, queries
from namesake.llm.tables import SCHEMAS, read_corpus_table
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    WORDS,
    documents,
    sort_rows,
    generate_text,
    repartition_with_task_failures,
    with_conflicting_columns,
)
from tests.support import rows, table

HIGH_QUALITY_DOCUMENTS = [
    (doc_id, generate_text(doc_id, 40 + doc_id)) for doc_id in range(100, 220)
]
# Synthetic low-quality text: excessive symbols, all caps, a single repeated word, and every word doubled.
LOW_QUALITY_DOCUMENTS = [
    *(
        (doc_id, generate_text(doc_id, 80).replace(" ", "$$$ "))
        for doc_id in range(300, 310)
    ),
    *((doc_id, generate_text(doc_id, 80).upper()) for doc_id in range(310, 320)),
    *((doc_id, f"{WORDS[doc_id - 300]} " * 80) for doc_id in range(320, 330)),
    *(
        (
            doc_id,
            " ".join(f"{word} {word}" for word in generate_text(doc_id, 40).split()),
        )
        for doc_id in range(330, 340)
    ),
]
LABELS = [
    (doc_id, int(doc_id < 300))
    for doc_id, _ in HIGH_QUALITY_DOCUMENTS + LOW_QUALITY_DOCUMENTS
    if doc_id % 2
]


def labels(spark, label_rows):
    return table(spark, SCHEMAS["labels"], label_rows)


def test_weights_match_likelihood_ratio_and_unlabelled_low_quality_documents_are_dropped(
    spark,
):
    sampled_df = quality.resample(
        documents(spark, HIGH_QUALITY_DOCUMENTS + LOW_QUALITY_DOCUMENTS),
        labels(spark, LABELS),
        quality.ResamplingSettings(bucket_bits=10),
    )
    actual = rows(sampled_df.select("document.*", "log_weight", "keep"))
    folds = {doc_id: text_hash % 5 for doc_id, text_hash, *_ in actual}
    buckets = {
        doc_id: quality.ngram_buckets(pa.array([text]), 10)[0].ravel()
        for doc_id, text in HIGH_QUALITY_DOCUMENTS + LOW_QUALITY_DOCUMENTS
    }
    raw_dist = np.bincount(np.concatenate(list(buckets.values())), minlength=1025) + 1
    raw_dist = raw_dist / raw_dist.sum()
    for doc_id, _, log_weight, _ in actual:
        out_of_fold_buckets = [
            buckets[other_id]
            for other_id, is_high_quality in LABELS
            if is_high_quality and folds[other_id] != folds[doc_id]
        ]
        target_dist = np.bincount(np.concatenate(out_of_fold_buckets), minlength=1025)
        target_dist = (target_dist + 1025 * raw_dist) / (target_dist.sum() + 1025)
        assert log_weight == pytest.approx(
            256 * np.log(target_dist / raw_dist)[buckets[doc_id]].mean()
        )
    assert [doc_id for doc_id, *_, keep in actual if keep] == [
        doc_id for doc_id, _ in HIGH_QUALITY_DOCUMENTS
    ]


def test_gumbel_top_k_sampling_is_independent_of_partitioning(spark):
    duplicates_df = documents(spark, [(doc_id, "same text") for doc_id in range(3000)])

    def sample_rows(df, seed):
        sampled_df = quality.resample(
            df, labels(spark, []), quality.ResamplingSettings(keep=500, seed=seed)
        )
        return rows(
            sampled_df.select("rank", "document.doc_id", "sampling_key", "keep")
        )

    sampled_rows = sample_rows(duplicates_df, 1)
    sampling_keys = [row[2] for row in sampled_rows]
    assert [row[3] for row in sampled_rows] == [True] * 500 + [False] * 2500
    assert sampling_keys == sorted(sampling_keys, reverse=True)
    assert (np.mean(sampling_keys), np.std(sampling_keys)) == pytest.approx(
        (np.euler_gamma, math.pi / math.sqrt(6)), abs=0.08
    )
    assert (
        sample_rows(repartition_with_task_failures(duplicates_df), 1)
        == sampled_rows
        != sample_rows(duplicates_df, 2)
    )


def test_handles_edge_case_rows_and_labels(spark):
    input_df = with_conflicting_columns(
        documents(spark, [row for row in EDGE_CASE_DOCUMENTS if row[0] != 4])
    )
    labels_df = with_conflicting_columns(
        labels(spark, [(None, 0), (5, None), (5, 1), (5, 1), (-6, 1), (1, 0), (77, 0)])
    )
    filtered_df = quality.filter_by_resampling(input_df, labels_df)
    assert filtered_df.columns == input_df.columns
    assert rows(filtered_df, "doc_id", "text") == sort_rows(
        row[:2] for row in EDGE_CASE_DOCUMENTS if row[0] in (None, 5, -6)
    )


def test_selection_agrees_with_held_out_labels_on_sample_data(spark, sample_data):
    corpus_df, labels_df = (
        read_corpus_table(spark, f"{sample_data}/sf0.01", name)
        for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 2 == 0
    sampled_df = quality.resample(corpus_df, labels_df.filter(~is_held_out)).select(
        "document.doc_id", "keep"
    )
    held_out_rows = rows(
        sampled_df.join(labels_df.filter(is_held_out), "doc_id"), "quality", "keep"
    )
    assert (
        np.mean([keep for is_high_quality, keep in held_out_rows if is_high_quality])
        > 0.97
    )
    assert (
        np.mean(
            [keep for is_high_quality, keep in held_out_rows if not is_high_quality]
        )
        < 0.1
    )


def test_quality_selection_ranks_every_document(spark, sample_data):
    actual = rows(
        queries.quality_selection(spark, f"{sample_data}/sf0.001"),
        "rank",
        "doc_id",
        "keep",
    )
    assert (
        [row[0] - 1 for row in actual]
        == sorted(row[1] for row in actual)
        == list(range(200))
    )
    assert 0.7 < np.mean([row[2] for row in actual]) < 0.95
