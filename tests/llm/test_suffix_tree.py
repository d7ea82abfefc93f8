import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from namesake.llm import queries
from namesake.llm.suffix_tree import TreeSettings, fit_suffix_tree, score_texts
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_SETTINGS, rows, session_settings


class ReferenceSuffixTree:
    """Pure-Python reference implementation of the suffix tree. ``None`` marks the start and end of each text."""

    def __init__(self, texts, settings):
        self.counts = Counter()
        self.followers = defaultdict(set)
        self.settings = settings
        for tokens in map(self.tokens, texts):
            for end in range(2, len(tokens) + 1):
                self.counts.update(
                    tokens[start:end]
                    for start in range(max(0, end - settings.max_depth - 1), end)
                )
        self.words = {
            ngram[0]: count for ngram, count in self.counts.items() if len(ngram) == 1
        }
        self.total = sum(self.words.values())
        for ngram, count in self.counts.items():
            if len(ngram) > 1 and count >= settings.min_count:
                self.followers[ngram[:-1]].add(ngram[-1])
        diverging = filter(self.diverges, list(self.followers))
        self.retained = {()} | {
            context[start:] for context in diverging for start in range(len(context))
        }

    @staticmethod
    def tokens(text):
        return (None, *(text or "").encode().lower().split(), None)

    def diverges(self, context):
        next_words = self.followers[context]
        probs, parent_probs = (
            [self.probability(node, word) for word in next_words]
            for node in (context, context[1:])
        )
        pairs = zip(
            [*probs, 1 - sum(probs)],
            [*parent_probs, 1 - sum(parent_probs)],
            strict=True,
        )
        kl_divergence = sum(p * math.log(p / q) for p, q in pairs)
        return (
            self.counts[context] * kl_divergence
            > len(next_words) * math.log(self.total) / 2
        )

    def probability(self, context, word):
        if not context:
            return (self.words.get(word, 0) + 0.5) / (
                self.total + 0.5 * (len(self.words) + 1)
            )
        if word in (next_words := self.followers[context]):
            return (
                self.counts[(*context, word)] - self.settings.discount
            ) / self.counts[context]
        backoff_mass, parent_mass = (
            1 - sum(self.probability(node, w) for w in next_words)
            for node in (context, context[1:])
        )
        return backoff_mass / parent_mass * self.probability(context[1:], word)

    def state(self, history):
        return next(
            history[start:]
            for start in range(len(history) + 1)
            if history[start:] in self.retained
        )

    def row(self, doc_id, text):
        tokens = self.tokens(text)
        depth = self.settings.max_depth
        states = [
            self.state(tokens[max(0, pos - depth) : pos])
            for pos in range(1, len(tokens))
        ]
        base_score = sum(math.log10(self.probability((), word)) for word in tokens[1:])
        score = sum(map(math.log10, map(self.probability, states, tokens[1:])))
        return (
            doc_id,
            len(states),
            sum(word in self.words for word in tokens[1:]),
            base_score,
            score,
        )


def phrases(seed):
    """Generate text in which the word after ``of`` or ``in the`` is predictable only from the word before it."""
    rng = random.Random(seed)
    phrase_pool = [
        "Cup of tea",
        "bag of nails",
        "fish in the sea",
        "birds in the sky",
        generate_text(seed, 2),
        f"once{seed}",
    ]
    return " ".join(rng.choices(phrase_pool, k=rng.randrange(12)))


def assert_scores(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, sort_rows(expected), strict=True):
        assert actual_row == pytest.approx(expected_row)


@pytest.mark.parametrize(
    "settings",
    [
        TreeSettings(),
        TreeSettings(max_depth=1, min_count=69),
        TreeSettings(max_broadcast=8),
    ],
)
def test_scores_match_reference_implementation(spark, settings):
    training = [
        *((seed, phrases(seed)) for seed in range(100, 300)),
        *EDGE_CASE_DOCUMENTS[:-1],
    ]
    test_docs = [
        *((seed, phrases(seed)) for seed in range(280, 320)),
        *EDGE_CASE_DOCUMENTS,
    ]
    with session_settings(spark, LARGE_DATA_SETTINGS):
        tree = fit_suffix_tree(
            with_conflicting_columns(documents(spark, training)), settings
        )
        actual = rows(
            score_texts(with_conflicting_columns(documents(spark, test_docs)), tree)
        )
    reference = ReferenceSuffixTree([row[1] for row in training], settings)
    assert_scores(actual, [reference.row(*row[:2]) for row in test_docs])
    assert [contexts_df.count() for contexts_df in tree.contexts] == [
        sum(len(context) == depth for context in reference.retained)
        for depth in range(1, settings.max_depth + 1)
    ]


def test_sharded_ngram_lookup_handles_frequent_suffixes(spark):
    rng = random.Random(0)
    words = ["a", "b", *(f"w{i}" for i in range(300))]
    word_weights = [600, 150, *[1] * 300]
    phrase_pool = [" ".join(rng.choices(words, word_weights, k=6)) for _ in range(400)]
    texts = [
        (doc_id, " ".join(rng.choices(phrase_pool, k=rng.randrange(12))))
        for doc_id in range(500)
    ]
    settings = TreeSettings(max_broadcast=128)
    tree = fit_suffix_tree(documents(spark, texts[:400]), settings)
    reference = ReferenceSuffixTree([text for _, text in texts[:400]], settings)
    assert (
        reference.counts[b"a", b"a", b"a"] > tree.common_uses
        and tree.weights.count() > 1000
    )
    assert_scores(
        rows(score_texts(documents(spark, texts), tree)),
        [reference.row(*row) for row in texts],
    )


def test_scoring_leaves_no_ngram_checkpoints_when_tree_exceeds_broadcast_limit(spark):
    texts = [(seed, generate_text(seed % 10, 3000)) for seed in range(30)]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    tree = fit_suffix_tree(
        documents(spark, texts), TreeSettings(max_depth=1, max_broadcast=8)
    )
    existing_paths = set(checkpoint_dir.rglob("*"))
    scores_df = score_texts(documents(spark, texts), tree)
    stored_bytes = sum(
        path.stat().st_size
        for path in set(checkpoint_dir.rglob("*")) - existing_paths
        if path.is_file()
    )
    assert stored_bytes < sum(n_tokens for (n_tokens,) in rows(scores_df, "n_tokens"))
    assert not list(checkpoint_dir.glob("temporary_*"))


def test_retains_ngram_with_three_occurrences_in_millions_of_tokens(spark):
    training = [*["filler " * 10_000] * 320, *["rare pair"] * 3]
    tree = fit_suffix_tree(documents(spark, enumerate(training)))
    actual = score_texts(documents(spark, [(1, "rare pair")]), tree).first()
    assert actual.score == pytest.approx(
        math.log10(2.25 / len(training) * (2.25 / 3) ** 2)
    )


def test_reference_tree_retains_predictive_contexts_and_probabilities_sum_to_one():
    reference = ReferenceSuffixTree(map(phrases, range(200)), TreeSettings())
    assert {
        (b"cup", b"of"),
        (b"fish", b"in", b"the"),
        (b"in", b"the"),
    } <= reference.retained
    assert not {(b"of", b"tea"), (b"tea", b"cup", b"of")} & reference.retained
    for context in reference.retained:
        assert sum(
            reference.probability(context, word)
            for word in [*reference.words, b"unknown"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("training", [[], ["a b a b a b a b a"]])
def test_handles_empty_or_tiny_training_set(spark, training):
    tree = fit_suffix_tree(documents(spark, enumerate(training)))
    reference = ReferenceSuffixTree(training, TreeSettings())
    test_docs = [(1, "a b c"), (2, None)]
    assert_scores(
        rows(score_texts(documents(spark, test_docs), tree)),
        [reference.row(*row) for row in test_docs],
    )
    assert rows(score_texts(documents(spark, []), tree)) == []


def test_tree_outperforms_unigram_baseline_on_held_out_sample_documents(
    spark, sample_data
):
    texts = rows(
        pq.read_table(f"{sample_data}/sf0.01/documents.parquet"), "doc_id", "text"
    )
    held_out_ids = {
        doc_id for doc_id, _ in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    baseline = ReferenceSuffixTree(
        [text for doc_id, text in texts if doc_id not in held_out_ids],
        TreeSettings(max_depth=0),
    )
    actual = queries.language_model_scores(spark, f"{sample_data}/sf0.01").toArrow()
    assert_scores(
        rows(actual, "doc_id", "n_tokens", "n_known", "base_score"),
        [baseline.row(*row)[:4] for row in texts],
    )
    expected_split = [
        (doc_id, doc_id in held_out_ids, baseline.total) for doc_id, _ in texts
    ]
    assert rows(actual, "doc_id", "held_out", "train_tokens") == expected_split
    gains = [
        score - base
        for is_held_out, base, score in rows(actual, "held_out", "base_score", "score")
        if is_held_out
    ]
    assert sum(gain > 0 for gain in gains) > 0.7 * len(gains)
    assert sum(gains) > 0
