"""Text scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, *The Power of Amnesia*, 1996).

The root is a smoothed unigram distribution. Every other node is a context of up to ``max_depth`` words. It stores
discounted counts for its frequent next words and backs off to its parent, the context without its oldest word, for the
remaining probability mass. A context is retained only if it diverges significantly from its parent, or if a longer
context does. Each word is predicted by the longest retained context that precedes it.

Counts cover the full training corpus and the tree size is unbounded: counting, smoothing and pruning run on DataFrames.
Each node stores log-probability deltas relative to its parent. The deltas sum to the prediction of the longest retained
context, so a text's score is a sum over its phrases (n-grams). The most frequent phrases (hot keys) are broadcast. The
rest (cold keys) are sharded by their shortest non-common suffix. All cold phrases ending at a token therefore share a
shard, and each token is shuffled once, with its preceding words. Words and phrases are compared by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    expr,
    floor,
    isnotnull,
    lit,
    log,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from namesake.llm.arrays import (
    ASCII_WHITESPACE_BYTES,
    GOLDEN_RATIO,
    hash_tokens,
    offsets_to_row_indices,
    iter_row_blocks,
    splitmix64,
)
from namesake.llm.frames import (
    checks_retries,
    frees_shuffles,
    scratch_tables,
    text_or_empty,
)
from namesake.llm.packets import PACKET_SCHEMA, encode_packets, decode_packets
from namesake.operators.relational import join_skewed
from namesake.workspace import materialize

_BYTE_CLASSES = (~np.isin(np.arange(256), ASCII_WHITESPACE_BYTES)).astype(np.uint8)

# End-of-text token. Also serves as the context of a text's first word.
_BOUNDARY_TOKEN = -1
_PSEUDO_COUNT = 0.5
_KEYS_PER_BATCH = 1 << 22
_TOKENS_PER_BUCKET = 1 << 20
_PHRASES_PER_BUCKET = 1 << 20
_NUM_SHARDS = 1 << 16

# Shuffle files hold only one pass's tokens at a time. Each pass reshuffles the tree, so keep this small.
_SCORING_PASSES = 3
_SUMS_SCHEMA = "row bigint, doc_id bigint, n_tokens bigint, n_known bigint, base double, gain double"

# Each key sets three bits in one 64-bit Bloom filter slot. These shifts select the key bits that determine which.
_BLOOM_SHIFTS = (40, 46, 52)


@dataclass(frozen=True)
class TreeSettings:
    """Training settings. A phrase is frequent if it occurs at least ``min_count`` times, regardless of corpus size.

    A context passes the divergence test if its count times its Kullback-Leibler divergence from its parent exceeds
    ``penalty`` times the Bayesian information criterion (BIC) penalty for its next words.

    ``max_broadcast`` caps the number of words, phrases or Bloom filter slots per broadcast. It does not affect results.
    """

    max_depth: int = 3
    min_count: int = 3
    discount: float = 0.75
    penalty: float = 1.0
    max_broadcast: int = 1 << 20


DEFAULT_TREE_SETTINGS = TreeSettings()


@dataclass(frozen=True)
class SuffixTree:
    """A fitted model, with one DataFrame of retained ``contexts`` per depth, starting at 1.

    ``weights`` holds the ``key`` and count (``uses``) of all words, retained contexts and their phrases. ``base`` is
    the log10 ratio of a word's root probability to an unknown word's. ``gain`` is what other nodes add per occurrence.

    A phrase whose count exceeds ``common_uses`` is common, and is stored even without a gain. ``shard`` is derived from
    a phrase's shortest non-common suffix. ``vocabulary`` holds the most frequent words, which are shuffled as indices.
    """

    weights: DataFrame
    contexts: list[DataFrame]
    train_tokens: int
    smoothed_total: float
    max_broadcast: int
    common_uses: float
    vocabulary: Broadcast


@frees_shuffles
def fit_suffix_tree(
    documents: DataFrame, settings: TreeSettings = DEFAULT_TREE_SETTINGS
) -> SuffixTree:
    """Fit a suffix tree on the ``text`` column, without deduplicating rows.

    Text is ASCII-lowercased and split on ASCII whitespace. An end token is appended to every text, including null and
    empty ones. If the input has no rows, every token is unknown and has probability 1.
    """
    with scratch_tables(documents.sparkSession) as write_scratch:
        return _fit_tree(
            documents.select(text_or_empty().alias("text")), settings, write_scratch
        )


@frees_shuffles
@checks_retries
def score_texts(documents: DataFrame, tree: SuffixTree) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``base_score`` is the log10 probability under the root alone, and ``score`` under the full tree. A null or empty
    text consists of just the end token. IDs may be null, and duplicate rows are scored separately.
    """
    spark = documents.sparkSession
    is_hot, num_phrases = _hot_condition_and_count(tree.weights, tree.max_broadcast)
    buckets = max(
        4 * spark.sparkContext.defaultParallelism, num_phrases // _PHRASES_PER_BUCKET
    )
    hot_weights = (
        tree.weights.where(is_hot)
        .select("key", "base", "gain", col("uses") > tree.common_uses)
        .toArrow()
    )
    keys, *values = (column.to_numpy() for column in hot_weights.columns)
    nodes = spark.sparkContext.broadcast((pd.Index(keys), *values))
    score_hot = partial(
        _score_hot_phrases,
        nodes=nodes,
        vocabulary=tree.vocabulary,
        depth=len(tree.contexts),
        buckets=buckets,
    )
    texts = documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )

    def score_pass(pass_index: int, cold_weights: DataFrame) -> DataFrame:
        pass_texts = texts.where(
            pmod(xxhash64("doc_id", "text"), lit(_SCORING_PASSES)) == pass_index
        )
        with_row_ids = pass_texts.withColumn("row", monotonically_increasing_id())
        hot_scored = with_row_ids.mapInArrow(
            score_hot, f"{PACKET_SCHEMA}, {_SUMS_SCHEMA}"
        ).withColumn("is_text", lit(True))
        combined = hot_scored.unionByName(
            cold_weights.withColumn("is_text", lit(False)), allowMissingColumns=True
        )
        partitioned = combined.repartitionById(
            buckets, col("bucket").cast("int")
        ).sortWithinPartitions("is_text")
        partial_sums = partitioned.mapInArrow(
            partial(_score_cold_phrases, vocabulary=tree.vocabulary), _SUMS_SCHEMA
        ).repartition("row")
        base_score = F.sum("n_tokens") * math.log10(
            _PSEUDO_COUNT / tree.smoothed_total
        ) + F.sum("base")
        scores = partial_sums.groupBy("row").agg(
            F.max("doc_id").alias("doc_id"),
            *(F.sum(name).alias(name) for name in ("n_tokens", "n_known")),
            base_score.alias("base_score"),
            (base_score + F.sum("gain")).alias("score"),
        )
        return materialize(scores.drop("row"))

    with scratch_tables(spark) as write_scratch:
        cold_weights = write_scratch(
            tree.weights.where(~is_hot).mapInArrow(
                partial(_pack_weights, buckets=buckets), PACKET_SCHEMA
            )
        )
        return reduce(
            DataFrame.union,
            [
                score_pass(pass_index, cold_weights)
                for pass_index in range(_SCORING_PASSES)
            ],
        )


def _fit_tree(
    texts: DataFrame,
    settings: TreeSettings,
    write_scratch: Callable[[DataFrame], DataFrame],
) -> SuffixTree:
    # Each task pre-aggregates its counts, so repartition first to skip Spark's map-side aggregation.
    partial_counts = texts.mapInArrow(
        _count_words, "key bigint, uses bigint"
    ).repartition("key")
    words = write_scratch(
        partial_counts.groupBy("key").agg(F.sum("uses").alias("uses"))
    ).withColumn("shard", _shard_by_key())
    train_tokens, num_distinct_words = words.agg(
        coalesce(F.sum("uses"), lit(0)), F.count("*")
    ).first()
    smoothed_total = train_tokens + _PSEUDO_COUNT * (num_distinct_words + 1)
    # Even phrases with half this count fit in the broadcast, so a common phrase is always hot.
    common_uses = (
        2 * (settings.max_depth + 1) * train_tokens / max(settings.max_broadcast, 1)
    )

    root_columns = {
        "suffix": lit(None).cast("bigint"),
        "suffix_uses": lit(smoothed_total),
    }
    levels = [words.where(col("uses") >= settings.min_count).withColumns(root_columns)]
    vocabulary = texts.sparkSession.sparkContext.broadcast(
        _most_frequent_words(levels[0], settings.max_broadcast)
    )
    shard = when(col("suffix_uses") > common_uses, _shard_by_key()).otherwise(
        col("shard")
    )
    for length in range(2, settings.max_depth + 2):
        phrases = _find_frequent_phrases(
            texts, levels[-1], length, train_tokens, vocabulary, settings
        )
        levels.append(write_scratch(phrases.withColumn("shard", shard)))

    contexts, weights = [], []
    for depth in range(settings.max_depth, 0, -1):
        parent_count = col("suffix_uses") + (
            _PSEUDO_COUNT if depth == 1 else -settings.discount
        )
        followers = levels[depth].withColumns(
            {"own": col("uses") - settings.discount, "in_parent": parent_count}
        )
        candidates = _test_context_divergence(
            levels[depth - 1], followers, train_tokens, settings.penalty
        )
        retained = materialize(
            _prune_contexts(candidates, contexts[0])
            if contexts
            else candidates.where("diverges")
        )
        weights.append(
            materialize(
                _with_backoffs(
                    _follower_gains(followers, retained, common_uses), contexts
                )
            )
        )
        contexts.insert(0, retained)

    root_weights = words.withColumns(
        {"base": log10(col("uses") / _PSEUDO_COUNT + 1), "gain": lit(0.0)}
    )
    all_weights = reduce(
        DataFrame.unionByName,
        weights,
        materialize(_with_backoffs(root_weights, contexts)),
    )
    return SuffixTree(
        all_weights,
        contexts,
        train_tokens,
        smoothed_total,
        settings.max_broadcast,
        common_uses,
        vocabulary,
    )


def _find_frequent_phrases(
    texts: DataFrame,
    shorter_phrases: DataFrame,
    length: int,
    train_tokens: int,
    vocabulary: Broadcast,
    settings: TreeSettings,
) -> DataFrame:
    """Return the frequent phrases of ``length`` words. ``context`` omits the last word and ``suffix`` the first."""
    spark_context = texts.sparkSession.sparkContext
    bloom = spark_context.broadcast(
        _build_bloom_filter(shorter_phrases, settings.max_broadcast)
    )
    buckets = max(
        4 * spark_context.defaultParallelism, train_tokens // _TOKENS_PER_BUCKET
    )
    count_partition = partial(
        _count_phrases,
        length=length,
        bloom=bloom,
        vocabulary=vocabulary,
        buckets=buckets,
    )

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        window_counts = np.hstack(list(decode_packets(bucket)))
        _, windows, counts = _aggregate_windows(window_counts[:-1], window_counts[-1])
        is_frequent = counts >= settings.min_count
        *_, context_and_suffix, (keys,) = _subphrase_keys(
            _decode_windows(windows[:, is_frequent], vocabulary.value)
        )
        return pa.table(
            [keys, *context_and_suffix, counts[is_frequent]],
            ["key", "context", "suffix", "uses"],
        )

    counts_by_bucket = texts.mapInArrow(count_partition, PACKET_SCHEMA).groupBy(
        "bucket"
    )
    phrases = counts_by_bucket.applyInArrow(
        aggregate_bucket, "key bigint, context bigint, suffix bigint, uses bigint"
    )
    return join_skewed(
        phrases,
        shorter_phrases.selectExpr("key AS suffix", "uses AS suffix_uses", "shard"),
        ["suffix"],
    )


def _shard_by_key() -> Column:
    return pmod("key", lit(_NUM_SHARDS))


def _test_context_divergence(
    phrases: DataFrame, followers: DataFrame, train_tokens: int, penalty: float
) -> DataFrame:
    """Return the phrases that have followers, with their ``backoff`` weight and whether each ``diverges`` from its parent."""
    follower_stats = followers.groupBy(col("context").alias("key")).agg(
        F.count("*").alias("followers"),
        F.sum("own").alias("own"),
        F.sum("in_parent").alias("in_parent"),
        F.sum(col("own") * log(col("own") / col("in_parent"))).alias("log_ratios"),
    )
    scale = col("suffix_uses") / col("uses")
    residual_count = col("uses") - col("own")
    backoff = scale * residual_count / (col("suffix_uses") - col("in_parent"))
    weighted_kl = (
        col("log_ratios") + col("own") * log(scale) + residual_count * log(backoff)
    )
    bic_penalty = penalty * col("followers") * math.log(max(train_tokens, 1)) / 2
    result_columns = (
        scale.alias("scale"),
        backoff.alias("backoff"),
        (weighted_kl > bic_penalty).alias("diverges"),
    )
    return phrases.join(follower_stats, "key").select(
        "key", "suffix", "uses", "shard", *result_columns
    )


def _prune_contexts(candidates: DataFrame, longer_contexts: DataFrame) -> DataFrame:
    """Keep the contexts that diverge or are the parent of a longer retained context."""
    parents = longer_contexts.selectExpr(
        "suffix AS key", "true AS is_parent"
    ).distinct()
    return (
        candidates.join(parents, "key", "left")
        .where("diverges OR is_parent")
        .drop("is_parent")
    )


def _follower_gains(
    followers: DataFrame, contexts: DataFrame, common_uses: float
) -> DataFrame:
    """Compute the log10 ratio of each stored follower's probability to its backoff probability."""
    factors = contexts.selectExpr("key AS context", "scale / backoff AS factor")
    joined = join_skewed(followers, factors, ["context"], "left")
    return joined.where(isnotnull("factor") | (col("uses") > common_uses)).selectExpr(
        "key",
        "uses",
        "shard",
        "0D AS base",
        "coalesce(log10(factor * own / in_parent), 0D) AS gain",
    )


def _with_backoffs(weights: DataFrame, contexts: list[DataFrame]) -> DataFrame:
    """Add the log10 backoff weights of ``contexts[0]`` to ``weights``. Both must have the same phrase length."""
    if not contexts:
        return weights
    backoffs = contexts[0].selectExpr(
        "key", "uses", "shard", "0D AS base", "log10(backoff) AS gain"
    )
    max_aggs = (F.max(name).alias(name) for name in ("uses", "shard"))
    sum_aggs = (F.sum(name).alias(name) for name in ("base", "gain"))
    return (
        weights.unionByName(backoffs)
        .repartition("key")
        .groupBy("key")
        .agg(*max_aggs, *sum_aggs)
    )


def _hot_condition_and_count(phrases: DataFrame, limit: int) -> tuple[Column, int]:
    """Return a predicate that selects at most ``limit`` of the most frequent phrases, and the total phrase count."""
    # 64-bit counts fall into about 500 log-scale bins, which bounds the size of this collect.
    frequency_bin = floor(8 * log2("uses"))
    total, max_cold_bin = 0, -1
    for bin_index, count in sorted(
        phrases.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        total += count
        if total > limit:
            max_cold_bin = max(max_cold_bin, bin_index)
    return frequency_bin > max_cold_bin, total


def _most_frequent_words(words: DataFrame, limit: int) -> pd.Index:
    """Return the keys of at most ``limit`` words, in descending order of frequency."""
    is_hot, _ = _hot_condition_and_count(words, limit)
    hot_words = words.where(is_hot).select("key", "uses").toArrow()
    return pd.Index(hot_words.sort_by([("uses", "descending")])["key"].to_numpy())


def _build_bloom_filter(phrases: DataFrame, max_slots: int) -> np.ndarray:
    """Build a Bloom filter over the phrase keys, using at most ``max_slots`` slots.

    The filter is only an optimisation. False positives are counted like any other phrase and then dropped as infrequent.
    """
    bloom = np.zeros(
        1 << (max(1, min(2 * phrases.count(), max_slots)).bit_length() - 1), np.int64
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _BLOOM_SHIFTS
    )
    slots = (
        phrases.groupBy(col("key").bitwiseAND(len(bloom) - 1))
        .agg(bit_or(expr(mask_sql)))
        .toArrow()
    )
    bloom[slots[0].to_numpy()] = slots[1].to_numpy()
    return bloom


def _might_contain(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    masks = reduce(
        np.bitwise_or, (1 << (keys >> shift & 63) for shift in _BLOOM_SHIFTS)
    )
    return bloom[keys & (len(bloom) - 1)] & masks == masks


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = (_tokenise(block["text"]) for block in iter_row_blocks(batches, "text"))
    for words in _rebatch_keys(
        tokens[positions > 0] for tokens, _, positions in blocks
    ):
        yield from pa.table(
            np.unique(words, return_counts=True), ["key", "uses"]
        ).to_batches(100_000)


def _count_phrases(
    batches: Iterator[pa.RecordBatch],
    length: int,
    bloom: Broadcast,
    vocabulary: Broadcast,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Count the phrases whose context and suffix may both be frequent, and pack the counts by hash range.

    Most candidates turn out to be rare, so minimise shuffle size by packing many per row and dictionary-encoding words.
    """

    def extract_candidates(texts: pa.Array) -> np.ndarray:
        tokens, _, positions = _tokenise(texts)
        *_, keys = _phrase_keys(tokens, length - 1)
        maybe_frequent = _might_contain(bloom.value, keys)
        end_indices = np.flatnonzero(
            maybe_frequent & np.roll(maybe_frequent, 1) & (positions >= length - 1)
        )
        return _encode_windows(tokens, end_indices, length, vocabulary.value)

    for candidates in _rebatch_keys(
        extract_candidates(block["text"]) for block in iter_row_blocks(batches, "text")
    ):
        hashes, windows, counts = _aggregate_windows(
            candidates, np.ones(candidates.shape[1], np.int64)
        )
        yield encode_packets((hashes >> 32) * buckets >> 32, [*windows, counts])


def _rebatch_keys(blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate blocks of keys into non-empty batches large enough to aggregate efficiently."""
    buffer, size = [], 0
    for block in blocks:
        buffer.append(block)
        size += block.size
        if size >= _KEYS_PER_BATCH:
            batch, buffer, size = np.hstack(buffer), [], 0
            yield batch
    if size:
        yield np.hstack(buffer)


def _aggregate_windows(
    windows: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, words and total count of each distinct window, sorted by hash."""
    hashes = reduce(_combine_hashes, windows)
    order = np.argsort(hashes)
    hashes = hashes[order]
    group_starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    return (
        hashes[group_starts],
        windows.take(order[group_starts], axis=1),
        np.add.reduceat(counts[order], group_starts),
    )


def _encode_windows(
    tokens: np.ndarray, end_indices: np.ndarray, length: int, vocabulary: pd.Index
) -> np.ndarray:
    """Return a column of the ``length`` tokens ending at each index, with in-vocabulary tokens dictionary-encoded."""
    vocab_indices = vocabulary.get_indexer(tokens)
    return np.where(vocab_indices >= 0, vocab_indices, tokens).take(
        np.arange(1 - length, 1)[:, None] + end_indices, mode="wrap"
    )


def _decode_windows(windows: np.ndarray, vocabulary: pd.Index) -> np.ndarray:
    """Replace the vocabulary indices in ``windows`` with their word keys."""
    if vocabulary.empty:
        return windows
    is_vocab_index = windows.view(np.uint64) < len(vocabulary)
    return np.where(
        is_vocab_index, vocabulary.to_numpy().take(windows, mode="clip"), windows
    )


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashed tokens, with boundary tokens around each text, and each token's text index and position."""
    words, offsets = hash_tokens(pc.ascii_lower(texts), _BYTE_CLASSES)
    tokens = np.insert(
        words.view(np.int64), np.repeat(offsets, 2)[1:-1], _BOUNDARY_TOKEN
    )
    starts = offsets + 2 * np.arange(len(offsets))
    text_indices = offsets_to_row_indices(starts)
    return tokens, text_indices, np.arange(len(tokens)) - starts[text_indices]


def _combine_hashes(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    return splitmix64(
        contexts.view(np.uint64) * GOLDEN_RATIO + suffixes.view(np.uint64)
    ).view(np.int64)


def _phrase_keys(tokens: np.ndarray, max_length: int) -> Iterator[np.ndarray]:
    """For each length from 1, yield the keys of the phrases ending at each token. Phrases may cross text boundaries."""
    keys = tokens
    yield keys
    for _ in range(1, max_length):
        keys = _combine_hashes(np.roll(keys, 1), keys)
        yield keys


def _subphrase_keys(keys: np.ndarray) -> Iterator[np.ndarray]:
    """For each length from 1, yield the keys of all subphrases within each column of words."""
    while len(keys):
        yield keys
        keys = _combine_hashes(keys[:-1], keys[1:])


def _pack_weights(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    columns = ("shard", "key", "base", "gain")
    blocks = (
        np.stack([batch[name].to_numpy().view(np.int64) for name in columns])
        for batch in batches
    )
    for shards, *weights in _rebatch_keys(blocks):
        yield encode_packets(shards % buckets, weights)


def _score_hot_phrases(
    batches: Iterator[pa.RecordBatch],
    nodes: Broadcast,
    vocabulary: Broadcast,
    depth: int,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Sum the hot phrase weights per text, and emit a lookup window for each token where a cold phrase may end.

    A window may extend into the previous text. It then contains two consecutive boundary tokens, so the longer phrases
    that cross into that text never match.
    """
    hot_index, bases, gains, is_common = nodes.value
    partial_sums = []

    def score_block(block: pa.RecordBatch) -> np.ndarray:
        tokens, text_indices, positions = _tokenise(block["text"])
        base, gain = np.zeros((2, len(tokens)))
        needs_cold_lookup = np.zeros(len(tokens), bool)
        shard_keys = tokens.copy()
        end_indices = common_end_indices = np.flatnonzero(positions)
        # Every suffix of a hot phrase is hot, so the lookup for a token can stop at its first miss.
        for context_length, keys in enumerate(_phrase_keys(tokens, depth + 1)):
            shard_keys[common_end_indices] = keys[common_end_indices]
            end_indices = end_indices[positions[end_indices] >= context_length]
            weight_indices = hot_index.get_indexer(keys[end_indices])
            needs_cold_lookup[end_indices] = weight_indices < 0
            hits = np.flatnonzero(weight_indices >= 0)
            end_indices = end_indices[hits]
            weight_indices = weight_indices[hits]
            base[end_indices] += bases[weight_indices]
            gain[end_indices] += gains[weight_indices]
            common_end_indices = end_indices[is_common[weight_indices]]

        row_ids = block["row"].to_numpy()
        starts = np.flatnonzero(positions == 0)
        end_indices = np.flatnonzero(needs_cold_lookup)
        doc_columns = {
            "row": row_ids,
            "doc_id": block["doc_id"],
            "n_tokens": np.diff(starts, append=len(tokens)) - 1,
        }
        partial_sums.append(pa.table(doc_columns | _segment_sums(starts, base, gain)))
        windows = _encode_windows(tokens, end_indices, depth + 1, vocabulary.value)
        return np.vstack(
            [
                shard_keys[end_indices] % _NUM_SHARDS % buckets,
                windows,
                row_ids[text_indices[end_indices]],
            ]
        )

    for lookups in _rebatch_keys(map(score_block, iter_row_blocks(batches, "text"))):
        yield from _union_packets_and_sums(
            encode_packets(lookups[0], lookups[1:]), partial_sums
        )
        partial_sums.clear()
    if partial_sums:
        yield from _union_packets_and_sums(
            encode_packets(np.zeros(0, np.int64), []), partial_sums
        )


def _score_cold_phrases(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Sum one bucket's cold weights per text and pass hot phrase sums through. Weight rows must precede text rows."""
    weights = [np.zeros((3, 0), np.int64)]
    cold_index = None
    for batch in batches:
        weights += decode_packets(batch.filter(pc.invert(batch["is_text"])))
        text_rows = batch.filter(batch["is_text"])
        yield text_rows.filter(text_rows["row"].is_valid()).select(
            ["row", "doc_id", "n_tokens", "n_known", "base", "gain"]
        )
        for lookups in decode_packets(text_rows.filter(text_rows["row"].is_null())):
            if cold_index is None:
                keys, bases, gains = np.hstack(weights)
                cold_index = pd.Index(keys)
                bases = bases.view(float)
                gains = gains.view(float)
            suffix_keys = [
                keys[-1]
                for keys in _subphrase_keys(
                    _decode_windows(lookups[:-1], vocabulary.value)
                )
            ]
            weight_indices = cold_index.get_indexer(
                np.column_stack(suffix_keys).ravel()
            )
            hits = np.flatnonzero(weight_indices >= 0)
            row_ids = lookups[-1][hits // len(suffix_keys)]
            weight_indices = weight_indices[hits]
            starts = np.flatnonzero(np.diff(row_ids, prepend=-1))
            doc_columns = {"row": row_ids[starts]} | dict.fromkeys(
                ("doc_id", "n_tokens"), pa.nulls(len(starts), pa.int64())
            )
            yield pa.record_batch(
                doc_columns
                | _segment_sums(starts, bases[weight_indices], gains[weight_indices])
            )


def _segment_sums(
    starts: np.ndarray, base: np.ndarray, gain: np.ndarray
) -> dict[str, np.ndarray]:
    terms = {"n_known": (base > 0).astype(np.int64), "base": base, "gain": gain}
    return {name: np.add.reduceat(values, starts) for name, values in terms.items()}


def _union_packets_and_sums(
    packets: pa.RecordBatch, partial_sums: list[pa.Table]
) -> list[pa.RecordBatch]:
    """Union the packets with the partial sums, filling missing columns with nulls."""
    return (
        pa.concat_tables([pa.table(packets), *partial_sums], promote_options="default")
        .combine_chunks()
        .to_batches()
    )
