"""Similarity joins: find similar pairs between two large sets of names without a cross join.

Blocking hashes each name into a few buckets, chosen so that similar names share at least one. The join prefilters
candidate pairs on length and bit fingerprints, and only the remaining pairs are scored exactly.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    length,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from namesake.functions import signatures
from namesake.functions.signatures import MAX_COVERED_EDITS
from namesake.functions.similarity import plain_score
from namesake.functions.text import char_ngrams
from namesake.operators.graph import connected_components
from namesake.operators.relational import (
    join_skewed,
    repartition_for_compute,
    top_n_per_key,
    with_columns_evaluated_once,
    with_group_aggregates,
)
from namesake.settings import PERFECT_SCORE
from namesake.workspace import materialize

# Buckets with more left-side names than this are salted into tiles to spread the work across tasks.
NAMES_PER_TILE = 1000
# Fraction of names sampled to estimate bucket sizes. Affects load balancing only, never the result.
SIZING_SAMPLE_FRACTION = 0.02
# Below this score blocking is ineffective, because almost every pair of names shares a bucket.
MIN_SUPPORTED_SCORE = 80
LONG_FINGERPRINT_WORDS = 8
HASHES_PER_BAND = 4
# Maximum number of similar pivots linked to each name. The cross-component pass finds any other edges needed.
PIVOT_LINKS = 2

_ID_COLUMNS = ("left_id", "right_id")
_NAME_COLUMNS = ("left_name", "right_name")


def find_similar_names(
    left: DataFrame,
    right: DataFrame | None,
    min_score: int,
    within: Sequence[str] = (),
    names_per_tile: int = NAMES_PER_TILE,
) -> DataFrame:
    """Return all (``left_name``, ``right_name``) pairs with a plain ``score`` of at least ``min_score``.

    Both inputs must have a ``name`` column. The ``within`` columns are additional join keys and are included in the
    output. If ``right`` is None, ``left`` is self-joined and each pair of distinct names is returned once. The result
    is exact, with no false negatives.
    """
    blocking = _EditDistanceBlocking(min_score)
    left = _assign_name_ids(left, within)
    right = left if right is None else _assign_name_ids(right, within)

    def find_candidates(
        condition: Column, left_buckets: Column, right_buckets: Column, num_words: int
    ) -> DataFrame:
        bucket_join = blocking.bucket_join(num_words, within, names_per_tile)
        return bucket_join.pairs(
            left.filter(condition), left_buckets, right.filter(condition), right_buckets
        )

    short_pairs = find_candidates(
        blocking.is_short, blocking.covering, blocking.covering, 1
    )
    long_pairs = find_candidates(
        blocking.is_long, blocking.pieces, blocking.stretches, LONG_FINGERPRINT_WORDS
    )
    ids = short_pairs.union(long_pairs).filter(
        "left_id < right_id" if right is left else "true"
    )
    return _scoring_at_least(min_score, _with_names(ids, left, right)).select(
        *within, *_NAME_COLUMNS, "score"
    )


def build_similar_name_edges(
    names: DataFrame, min_score: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return a subset of the ``find_similar_names`` self-join pairs that has the same connected components.

    The first pass compares each name with one pivot per bucket, which connects large clusters of similar names in
    linear time. The second pass only compares names across the resulting components, and excludes each bucket's
    largest component from the left side of the join.
    """
    blocking = _EditDistanceBlocking(min_score)
    names = _assign_name_ids(names, within)
    bucket_join = blocking.bucket_join(1, within)
    long_rows = bucket_join.rows(
        names.filter(blocking.is_long), array_union(blocking.pieces, blocking.stretches)
    )
    rows = bucket_join.rows(names.filter(blocking.is_short), blocking.covering).union(
        long_rows
    )
    aggs = [
        F.min(struct("id", "size", "bits_0")).alias("pivot"),
        count("*").alias("members"),
    ]
    rows = materialize(
        with_group_aggregates(
            _disable_broadcast(materialize(rows)), ["bucket"], *aggs
        ).filter("members > 1")
    )

    pivot_pairs = (
        rows.filter(bucket_join.may_be_close("", "pivot."))
        .filter("id <> pivot.id")
        .select("id", "pivot.id")
        .toDF(*_ID_COLUMNS)
    )
    pivot_matches = _scoring_at_least(min_score, _with_names(pivot_pairs, names, names))
    pivot_edges = materialize(
        top_n_per_key(pivot_matches, ["left_id"], ["right_id"], PIVOT_LINKS)
    )

    components = connected_components(pivot_edges.select(*_ID_COLUMNS)).toDF(
        "id", "group"
    )
    labelled = (
        rows.drop("pivot", "members")
        .join(components, "id", "left")
        .withColumn("group", coalesce("group", "id"))
    )
    labelled = materialize(labelled)
    sizes = labelled.groupBy("bucket", "group").count()
    largest = sizes.groupBy("bucket").agg(
        F.max(struct("count", "group"))["group"].alias("largest")
    )
    probes = join_skewed(_disable_broadcast(labelled), largest, ["bucket"]).filter(
        "group <> largest"
    )
    probes = materialize(probes.drop("largest"))
    cross_pairs = bucket_join.meetings(
        probes, labelled, probes.sample(SIZING_SAMPLE_FRACTION, seed=0)
    ).filter("left_group <> right_group")
    canonical_pairs = cross_pairs.select(
        least(*_ID_COLUMNS), greatest(*_ID_COLUMNS)
    ).toDF(*_ID_COLUMNS)
    cross_edges = _scoring_at_least(
        min_score, _with_names(canonical_pairs, names, names)
    )
    return pivot_edges.select(*within, *_NAME_COLUMNS).union(
        cross_edges.select(*within, *_NAME_COLUMNS)
    )


def find_trigram_similar_names(
    left: DataFrame,
    right: DataFrame,
    min_similarity: float = 0.7,
    recall: float = 0.99,
    hashes_per_band: int = HASHES_PER_BAND,
) -> DataFrame:
    """Use MinHash LSH to find name pairs with a trigram Jaccard ``similarity`` of at least ``min_similarity``.

    Similarities are exact, so there are no false positives. A pair at exactly ``min_similarity`` is found with
    probability ``recall``, more similar pairs with higher probability, and identical names always. Whether a pair is
    found does not depend on the other names in the input.

    Each extra hash per band roughly halves the collisions between names that share only one word, but requires more
    bands for the same recall. Increase ``hashes_per_band`` by one for every tripling of the names beyond 100,000.
    """
    if not (0 < min_similarity < 1 and 0 < recall < 1 and hashes_per_band >= 1):
        raise ValueError(
            "min_similarity and recall must lie strictly between 0 and 1, and a band needs a hash"
        )
    left, right = (
        _assign_name_ids(names.filter("length(name) >= 3")) for names in (left, right)
    )
    num_bands = math.ceil(
        math.log1p(-recall) / math.log1p(-(min_similarity**hashes_per_band))
    )
    buckets = signatures.minhash_bands("name", num_bands, hashes_per_band)

    trigrams = char_ngrams("name", 3)
    tolerance = (1 - min_similarity) / (1 + min_similarity) + 1e-9
    bucket_join = _BucketJoin(
        F.size(trigrams), signatures.set_fingerprint(trigrams), 1, tolerance
    )
    pairs = _with_names(
        bucket_join.pairs(left, buckets, right, buckets), left, right
    ).select(*_NAME_COLUMNS)

    with_trigrams = with_columns_evaluated_once(
        pairs, ours=char_ngrams("left_name", 3), theirs=char_ngrams("right_name", 3)
    )
    similarity = expr(
        "size(array_intersect(ours, theirs)) / size(array_union(ours, theirs))"
    )
    scored = with_columns_evaluated_once(with_trigrams, similarity=similarity).drop(
        "ours", "theirs"
    )
    return scored.filter(col("similarity") >= min_similarity)


@dataclass(frozen=True)
class _BucketJoin:
    """Joins names on bucket, dropping pairs that differ by more than ``tolerance`` times their combined ``size``.

    ``fingerprint`` is an array of ``words`` integers, in which each differing element flips one bit.
    """

    size: Column
    fingerprint: Column
    words: int
    tolerance: float
    within: Sequence[str] = ()
    names_per_tile: int = NAMES_PER_TILE

    def pairs(
        self,
        left: DataFrame,
        left_buckets: Column,
        right: DataFrame,
        right_buckets: Column,
    ) -> DataFrame:
        """Return candidate (``left_id``, ``right_id``) pairs, with one row per shared bucket."""
        sample = self._in_buckets(
            left.sample(SIZING_SAMPLE_FRACTION, seed=0).withColumn(
                "buckets", left_buckets
            )
        )
        return self.meetings(
            self.rows(left, left_buckets), self.rows(right, right_buckets), sample
        ).select(*_ID_COLUMNS)

    def rows(self, names: DataFrame, buckets: Column) -> DataFrame:
        """Explode names into one row per bucket, keeping only the ID, size and fingerprint."""
        features = with_columns_evaluated_once(
            names, buckets=buckets, size=self.size, bits=self.fingerprint
        )
        bit_columns = (f"bits[{i}] AS bits_{i}" for i in range(self.words))
        return self._in_buckets(features).selectExpr(
            "bucket", "id", "size", *bit_columns
        )

    def meetings(
        self, left_rows: DataFrame, right_rows: DataFrame, left_sample: DataFrame
    ) -> DataFrame:
        """Join two outputs of ``rows`` on bucket, salting skewed buckets, and apply the prefilter."""
        left = _prefix_columns(left_rows, "left")
        right = _prefix_columns(right_rows, "right")
        num_tiles = ceil(
            count("*") / (SIZING_SAMPLE_FRACTION * self.names_per_tile)
        ).alias("tiles")
        skewed_buckets = materialize(
            left_sample.groupBy("bucket").agg(num_tiles).filter("tiles > 1")
        )
        if not skewed_buckets.isEmpty():
            left = _split_skewed_buckets(
                left, skewed_buckets, "array(pmod(xxhash64(left_id), tiles))"
            )
            right = _split_skewed_buckets(
                right, skewed_buckets, "sequence(0, tiles - 1)"
            )
        return (
            _disable_broadcast(left).join(right, "bucket").filter(self.may_be_close())
        )

    def may_be_close(self, prefix_a: str = "left_", prefix_b: str = "right_") -> str:
        """Build the SQL predicate that prefilters a pair on size and fingerprint, given each side's column prefix."""
        hamming_distance = " + ".join(
            f"bit_count({prefix_a}bits_{i} ^ {prefix_b}bits_{i})"
            for i in range(self.words)
        )
        return f"greatest(abs({prefix_a}size - {prefix_b}size), {hamming_distance}) <= {self.tolerance}D * ({prefix_a}size + {prefix_b}size)"

    def _in_buckets(self, names: DataFrame) -> DataFrame:
        return names.withColumn("bucket", explode("buckets")).withColumn(
            "bucket", xxhash64("bucket", *self.within)
        )


class _EditDistanceBlocking:
    """Blocking keys that guarantee a shared bucket for any pair scoring at least ``min_score``.

    Pairs that include a short name use covering signatures, and pairs of long names use segment signatures.
    """

    def __init__(self, min_score: int):
        if not MIN_SUPPORTED_SCORE <= min_score <= PERFECT_SCORE:
            raise ValueError(
                f"min_score must lie between {MIN_SUPPORTED_SCORE} and {PERFECT_SCORE}: {min_score}"
            )
        # Edits allowed by a score that rounds up to ``min_score``: per character of both names, then of a single name.
        self.tolerance = (100.5 - min_score) / 100 + 1e-9
        edits_per_char = 2 * self.tolerance / (1 - self.tolerance)
        max_covered_length = math.floor((MAX_COVERED_EDITS + 1) / edits_per_char)
        self.is_short = length("name") <= max_covered_length + MAX_COVERED_EDITS
        self.is_long = length("name") > max_covered_length
        self.covering = signatures.covering_signatures("name", edits_per_char)
        # Segments must be narrow enough that every long name has at least one more segment than allowed edits.
        segment_width = math.floor(
            (MAX_COVERED_EDITS + 1) / (MAX_COVERED_EDITS + 2) / edits_per_char
        )
        self.pieces, self.stretches = signatures.segment_signatures(
            "name", segment_width, edits_per_char
        )

    def bucket_join(
        self,
        num_words: int,
        within: Sequence[str],
        names_per_tile: int = NAMES_PER_TILE,
    ) -> _BucketJoin:
        fingerprint = signatures.letter_fingerprint("name", num_words)
        return _BucketJoin(
            length("name"),
            fingerprint,
            num_words,
            self.tolerance,
            within,
            names_per_tile,
        )


def _disable_broadcast(rows: DataFrame) -> DataFrame:
    """Force a sort-merge join. Spark estimates size from the names before the explode and would wrongly broadcast."""
    return rows.hint("merge")


def _prefix_columns(rows: DataFrame, side: str) -> DataFrame:
    return rows.withColumnsRenamed(
        {name: f"{side}_{name}" for name in rows.columns if name != "bucket"}
    )


def _split_skewed_buckets(
    rows: DataFrame, skewed_buckets: DataFrame, tile_ids_expr: str
) -> DataFrame:
    with_tile_counts = join_skewed(rows, skewed_buckets, ["bucket"], "left").fillna(
        {"tiles": 1}
    )
    salted = with_tile_counts.withColumn("tile", explode(expr(tile_ids_expr)))
    return salted.withColumn("bucket", xxhash64("bucket", "tile")).select(*rows.columns)


def _assign_name_ids(names: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate names and assign each a surrogate ``id``, which the bucket join shuffles instead of the name."""
    distinct_names = repartition_for_compute(
        names.select(*within, "name").dropna().distinct()
    )
    return materialize(distinct_names.withColumn("id", monotonically_increasing_id()))


def _with_names(ids: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    with_left = ids.distinct().join(
        left.withColumnsRenamed({"name": "left_name", "id": "left_id"}), "left_id"
    )
    return with_left.join(
        right.selectExpr("name AS right_name", "id AS right_id"), "right_id"
    )


def _scoring_at_least(min_score: int, pairs: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(pairs, score=plain_score(*_NAME_COLUMNS)).filter(
        f"score >= {min_score}"
    )
