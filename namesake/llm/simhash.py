"""SimHash near-duplicate detection by meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance ``d`` only if some value is within ``ceil(d / 2)`` of both. Each
distinct fingerprint therefore emits every variant in its Hamming ball of that radius, equal variants are grouped, and
colliding fingerprints are verified.

A ball of radius 2 has 2,081 variants, too many to shuffle individually. They are bucketed by bit prefix instead:
one row represents all variants of a fingerprint that share a prefix, and the receiving task enumerates the remaining
bits. Longer prefixes shuffle more rows, so the prefix is only as long as the total variant count requires. Oversized
buckets are split on additional bits until every bucket fits in a task.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from math import comb
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    struct,
    translate,
    when,
    xxhash64,
)

from namesake.llm.arrays import iter_block_slices
from namesake.llm.frames import document_key, unique_column_name, text_or_empty
from namesake.operators.graph import connected_components
from namesake.operators.relational import (
    join_skewed,
    repartition_for_compute,
    top_n_per_key,
    with_group_aggregates,
)
from namesake.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_VARIANTS_PER_BUCKET = 1_000_000

# These only control how the work is partitioned. They do not affect the resulting links.
_MIN_PREFIX_BITS = 8
_NUM_SPLITS = 3
_VALUES_PER_BLOCK = 1 << 16


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``document`` key and ``fingerprint``, the bitwise strict majority of its XXH64 shingle hashes.

    Only ASCII letters are lower-cased. Every occurrence of a shingle counts. A text shorter than ``shingle_words``
    words is a single shingle, and a text with no words has fingerprint 0.
    """
    # Each sum packs the counters for two bits, 32 positions apart. Duplicate rows scale all counts equally, so the
    # majority is unchanged.
    packed_bit_counts = [
        expr(f"sum(hash >> {bit} & {1 << 32 | 1})") for bit in range(32)
    ]
    by_document = _shingle_hashes(documents, shingle_words).groupBy(
        "doc_id", "text_hash"
    )
    counts_df = by_document.agg(
        array(packed_bit_counts).alias("pairs"),
        count("*").alias("shingles"),
        count_if("is_first").alias("copies"),
    )
    bit_counts_expr = f"concat(transform(pairs, pair -> pair % {1 << 32}), transform(pairs, pair -> pair >> 32))"
    majority_expr = f"aggregate(reverse({bit_counts_expr}), 0L, (bits, ones) -> bits << 1 | int(2 * ones > shingles))"
    explode_copies_expr = (
        f"explode(array_repeat({majority_expr}, int(copies))) AS fingerprint"
    )
    return counts_df.selectExpr(
        "struct(doc_id, text_hash) AS document", explode_copies_expr
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. Null, empty and blank texts have
    fingerprint 0 and are linked like any other. Duplicate rows are preserved. Rows with a null id are linked
    normally, but ``component_id`` is null only if every id in the component is null.
    """
    grouped_df = _with_group_representative(documents, shingle_words, max_distance)
    return grouped_df.select(
        "document.doc_id",
        "fingerprint",
        col("first.document.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row from each of the ``near_duplicate_groups``, with all its columns.

    The row with the smallest id is kept. Ties are broken by text hash, and exact duplicates are reduced to one row.
    """
    grouped_df = _with_group_representative(documents, shingle_words, max_distance)
    key_column = unique_column_name(documents)
    representatives_df = (
        grouped_df.filter("document = first.document")
        .select(col("document").alias(key_column))
        .distinct()
    )
    deduplicated_df = top_n_per_key(
        documents.withColumn(key_column, document_key()),
        [key_column],
        [key_column],
        1,
        f"{key_column}_copy",
    )
    return deduplicated_df.join(representatives_df, key_column, "left_semi").drop(
        key_column, f"{key_column}_copy"
    )


def find_fingerprint_links(
    distinct_df: DataFrame,
    max_distance: int = 3,
    max_bucket_variants: int = MAX_VARIANTS_PER_BUCKET,
) -> DataFrame:
    """Return verified links (``fingerprint``, ``other``) between distinct fingerprints.

    Fingerprints that collide on a variant are each linked to the one nearest that variant, rather than pairwise. Any
    two within ``max_distance`` are linked directly or through a third, so the connected components are the same as
    for an all-pairs comparison.
    """
    radius = (max_distance + 1) // 2
    if not 0 <= max_distance or _hamming_ball_size(64, radius) > max_bucket_variants:
        raise ValueError(
            f"a ball for the distance {max_distance} must fit into a bucket of {max_bucket_variants}"
        )
    pending_df = distinct_df.select("fingerprint", col("fingerprint").alias("variant"))
    link_dfs, free_bits = [], 64
    for prefix_bits in prefix_widths(
        distinct_df.count() * _hamming_ball_size(64, radius), max_bucket_variants
    ):
        pending_df = _expand_bit_flips(
            pending_df, range(64 - prefix_bits, free_bits), radius
        )
        free_bits = 64 - prefix_bits
        pending_df = pending_df.withColumn(
            "bucket", shiftrightunsigned("variant", free_bits)
        )
        ball_sizes = lit(
            [
                _hamming_ball_size(free_bits, radius - used_flips)
                for used_flips in range(radius + 1)
            ]
        )
        bucket_sizes_df = pending_df.groupBy("bucket").agg(
            F.sum(get(ball_sizes, _variant_hamming_distance())).alias("variants")
        )
        oversized_df = materialize(
            bucket_sizes_df.filter(col("variants") > max_bucket_variants).select(
                "bucket"
            )
        )
        all_fit = oversized_df.isEmpty()
        within_limit_df = (
            pending_df
            if all_fit
            else join_skewed(pending_df, oversized_df, ["bucket"], "left_anti")
        )
        bucketed_df = repartition_for_compute(
            within_limit_df.select("bucket", "fingerprint"), "bucket"
        ).sortWithinPartitions("bucket")
        link_collisions = partial(
            _link_colliding_variants, free_bits=free_bits, max_distance=max_distance
        )
        link_dfs.append(
            bucketed_df.mapInArrow(link_collisions, "fingerprint bigint, other bigint")
        )
        if all_fit:
            break
        pending_df = materialize(
            join_skewed(pending_df, oversized_df, ["bucket"], "left_semi")
        )
    return reduce(DataFrame.unionByName, link_dfs).distinct()


def prefix_widths(
    num_variants: int, max_bucket_variants: int = MAX_VARIANTS_PER_BUCKET
) -> list[int]:
    """Return the bucket prefix width in bits for each split depth.

    The first width leaves the average bucket at most half full. The last is 64, where each bucket is a single variant.
    """
    initial_width = min(
        max((2 * num_variants // max_bucket_variants).bit_length(), _MIN_PREFIX_BITS),
        64 - _NUM_SPLITS,
    )
    return [
        initial_width + (64 - initial_width) * depth // _NUM_SPLITS
        for depth in range(_NUM_SPLITS + 1)
    ]


def _shingle_hashes(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per shingle. Codegen streams the rows into the aggregation without copying the word array."""
    text, start = text_or_empty(), col("start")
    is_ascii = octet_length(text) == length(text)
    lowercased = when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    words = regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)
    tokenized_df = documents.select(
        document_key().alias("document"), words.alias("words")
    ).select("document.*", "words")
    exploded_df = tokenized_df.select(
        "*", posexplode_outer("words").alias("start", "word")
    ).fillna({"start": 0})
    shingle = concat_ws(
        " ", *(get("words", start + offset) for offset in range(shingle_words))
    )
    return exploded_df.filter(
        (start == 0) | (start + shingle_words <= size("words"))
    ).withColumns(
        {
            "hash": when(isnotnull("word"), xxhash64(shingle)).otherwise(0),
            "is_first": start == 0,
        }
    )


def _with_group_representative(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints_df = materialize(fingerprints(documents, shingle_words))
    # Deduplicate by fingerprint, so that any number of exact copies enters the search as a single row.
    sort_key = struct(isnull("document.doc_id").alias("lacks_id"), "document")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    links_df = find_fingerprint_links(distinct_df, max_distance)
    components_df = distinct_df.join(
        connected_components(links_df).toDF("fingerprint", "component"),
        "fingerprint",
        "left",
    )
    components_df = components_df.withColumn(
        "component", coalesce("component", "fingerprint")
    )
    representatives_df = with_group_aggregates(
        components_df, ["component"], F.min("first").alias("lowest")
    )
    return join_skewed(
        fingerprints_df,
        representatives_df.select("fingerprint", col("lowest").alias("first")),
        ["fingerprint"],
    )


def _expand_bit_flips(variants_df: DataFrame, bits: range, radius: int) -> DataFrame:
    """Expand each variant into all values that differ from it only in ``bits`` and stay in its fingerprint's ball."""
    masks = array(
        *(
            lit(_flip_masks(bits, radius - used_flips).view(np.int64))
            for used_flips in range(radius + 1)
        )
    )
    exploded_df = variants_df.select(
        "fingerprint",
        "variant",
        explode(get(masks, _variant_hamming_distance())).alias("mask"),
    )
    return exploded_df.select(
        "fingerprint", col("variant").bitwiseXOR(col("mask")).alias("variant")
    )


def _variant_hamming_distance() -> Column:
    return bit_count(col("variant").bitwiseXOR(col("fingerprint")))


def _hamming_ball_size(num_bits: int, radius: int) -> int:
    return sum(comb(num_bits, num_flips) for num_flips in range(radius + 1))


def _flip_masks(bits: range, radius: int) -> np.ndarray:
    bit_subsets = (
        subset
        for num_flips in range(radius + 1)
        for subset in combinations(bits, num_flips)
    )
    return np.array(
        [sum(1 << bit for bit in subset) for subset in bit_subsets], np.uint64
    )


def _link_colliding_variants(
    batches: Iterator[pa.RecordBatch], free_bits: int, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Enumerate each row's variants and link the fingerprints that share one. Rows must be sorted by bucket."""
    radius = (max_distance + 1) // 2
    masks = [
        _flip_masks(range(free_bits), radius - used_flips)
        for used_flips in range(radius + 1)
    ]
    for buckets, row_fingerprints in _iter_complete_buckets(batches):
        base_variants = buckets << free_bits | row_fingerprints & (1 << free_bits) - 1
        prefix_flips = np.bitwise_count(base_variants ^ row_fingerprints)
        bucket_offsets = np.flatnonzero(
            np.concatenate([[True], buckets[1:] != buckets[:-1], [True]])
        )
        bucket_sizes = np.add.reduceat(
            np.array(list(map(len, masks)))[prefix_flips], bucket_offsets[:-1]
        )
        for block_slice in iter_block_slices(bucket_sizes, _VALUES_PER_BLOCK):
            row_indices = np.arange(
                bucket_offsets[block_slice.start], bucket_offsets[block_slice.stop]
            )
            groups = [
                (row_indices[prefix_flips[row_indices] == used_flips], mask)
                for used_flips, mask in enumerate(masks)
            ]
            variants = np.concatenate(
                [(base_variants[group, None] ^ mask).ravel() for group, mask in groups]
            )
            source_fingerprints = np.concatenate(
                [
                    np.repeat(row_fingerprints[group], len(mask))
                    for group, mask in groups
                ]
            )
            if (
                links := _verify_links(variants, source_fingerprints, max_distance)
            ).size:
                yield pa.record_batch(
                    list(links.view(np.int64)), ["fingerprint", "other"]
                )


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the sorted input as two-row (bucket, fingerprint) matrices, splitting only at bucket boundaries."""
    buffer = np.empty((2, 0), np.uint64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, np.stack([batch["bucket"], batch["fingerprint"]]).view(np.uint64)]
        )
        if last_bucket_start := int((buffer[0] != buffer[0, -1]).sum()):
            yield buffer[:, :last_bucket_start]
            buffer = buffer[:, last_bucket_start:]
    if buffer.size:
        yield buffer


def _verify_links(
    variants: np.ndarray, source_fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    sorted_variants = np.sort(variants)
    duplicate_variants = np.unique(
        sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
    )
    if not len(duplicate_variants):
        return duplicate_variants
    is_collision = pc.is_in(pa.array(variants), pa.array(duplicate_variants)).to_numpy(
        zero_copy_only=False
    )
    variants = variants[is_collision]
    source_fingerprints = source_fingerprints[is_collision]
    order = np.lexsort(
        (
            source_fingerprints,
            np.bitwise_count(variants ^ source_fingerprints),
            variants,
        )
    )
    variants = variants[order]
    source_fingerprints = source_fingerprints[order]
    nearest = source_fingerprints[np.searchsorted(variants, variants)]
    is_link = (source_fingerprints != nearest) & (
        np.bitwise_count(source_fingerprints ^ nearest) <= max_distance
    )
    return np.ascontiguousarray(
        np.unique(
            np.sort([source_fingerprints[is_link], nearest[is_link]], axis=0), axis=1
        )
    )
