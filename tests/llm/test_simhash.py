import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from namesake.llm import queries, simhash
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_SETTINGS, rows, session_settings, table


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        components |= dict.fromkeys(merged := components[src] | components[dst], merged)
    return components


def brute_force_hamming_pairs(fingerprints, max_distance):
    return {
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    }


def reference_groups(input_rows):
    fingerprinted_rows = [(row[0], reference_fingerprint(row[1])) for row in input_rows]
    fingerprints = {value for _, value in fingerprinted_rows}
    components = reference_components(
        fingerprints, brute_force_hamming_pairs(fingerprints, 3)
    )
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprinted_rows if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other_value in rows_with_id
                    if other_value in components[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprinted_rows
    ]


def signed(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize(
    ("distance", "bucket_variants"), [(3, 10**6), (3, 2100), (2, 65), (4, 10**6)]
)
def test_links_are_within_hamming_distance_and_components_match_brute_force(
    spark, distance, bucket_variants
):
    rng, fingerprints = random.Random(distance), {0, *(1 << bit for bit in range(64))}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(5):
            fingerprints.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            )
    fingerprints = set(map(signed, fingerprints))
    fingerprints_df = table(
        spark, "fingerprint bigint", [(value,) for value in fingerprints]
    )
    links = rows(
        simhash.find_fingerprint_links(fingerprints_df, distance, bucket_variants)
    )
    assert {tuple(sorted(link)) for link in links} <= brute_force_hamming_pairs(
        fingerprints, distance
    )
    assert reference_components(fingerprints, links) == reference_components(
        fingerprints, brute_force_hamming_pairs(fingerprints, distance)
    )


@pytest.mark.parametrize(
    ("fingerprints", "first"),
    [(0, 8), (250_000, 11), (15_000_000, 16), (5 * 10**10, 28)],
)
def test_bucket_prefix_width_is_minimal_for_corpus_size(fingerprints, first):
    widths = simhash.prefix_widths(fingerprints * 2081)
    assert (widths[0], widths[-1]) == (first, 64)
    assert widths == sorted(set(widths))
    assert fingerprints * 2081 / 2**first <= simhash.MAX_VARIANTS_PER_BUCKET / 2


def test_groups_match_brute_force_for_edge_case_rows_and_duplicates(spark):
    base_text = generate_text("base", 900)
    near_duplicate_rows = [
        (100 + index, f"{base_text} {generate_text(index, 2)}") for index in range(30)
    ]
    short_rows = [
        (200, "One"),
        (201, " oNE\n"),
        (202, "one two"),
        (203, "a b c d"),
        (204, "É"),
        (205, "é"),
    ]
    input_rows = [
        *EDGE_CASE_DOCUMENTS,
        *near_duplicate_rows,
        *short_rows,
        *((300 + index, base_text) for index in range(200)),
    ]
    with session_settings(spark, LARGE_DATA_SETTINGS):
        actual = rows(
            simhash.near_duplicate_groups(
                with_conflicting_columns(documents(spark, input_rows))
            )
        )
    assert actual == sort_rows(
        (doc_id, signed(value), canonical_id)
        for doc_id, value, canonical_id in reference_groups(input_rows)
    )
    canonical_ids = {doc_id: canonical_id for doc_id, _, canonical_id in actual}
    assert [canonical_ids[doc_id] for doc_id in (None, 3, 129, 201, 205, 499)] == [
        None,
        1,
        100,
        200,
        205,
        100,
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    input_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_DOCUMENTS, (None, generate_text("twice", 70))])
    )
    deduplicated_df = simhash.drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == sort_rows(
        {row[:2] for row in EDGE_CASE_DOCUMENTS if row[0] not in (2, 3)}
    )


def test_near_duplicates_match_brute_force_on_sample_data(spark, sample_data):
    input_rows = rows(pq.read_table(f"{sample_data}/sf0.01/documents.parquet"))
    expected = [
        (doc_id, f"{value:016x}", canonical_id)
        for doc_id, value, canonical_id in reference_groups(input_rows)
    ]
    assert rows(queries.near_duplicates(spark, f"{sample_data}/sf0.01")) == expected
    assert any(doc_id != canonical_id for doc_id, _, canonical_id in expected)
