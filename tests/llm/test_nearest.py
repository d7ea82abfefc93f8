import math
import random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from namesake.llm import nearest, queries
from namesake.llm.tables import SCHEMAS
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_table, get_executed_plan, rows, table

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_knn(query_vectors, candidates, k):
    neighbors = []
    for query_id, query in query_vectors:
        scores = {
            candidate_id: sum(map(int.__mul__, query, vector))
            for candidate_id, vector in candidates
            if candidate_id != query_id
        }
        top_k = sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:k]
        neighbors += [(query_id, rank, *item) for rank, item in enumerate(top_k, 1)]
    return sorted(neighbors)


def run_reference_query(data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS SELECT * FROM '{data_dir}/embeddings.parquet'"
        )
        return connection.sql(queries.NEAREST_VECTORS_SQL).to_arrow_table()


def test_bounds_tighten_from_coarse_to_fine_and_preserve_norms():
    vectors = np.random.default_rng(0).integers(-99, 99, (50, 32))
    levels = [
        *(
            nearest.segment_statistics(vectors, length)
            for length in nearest.SEGMENT_LENGTHS
        ),
        vectors,
    ]
    bounds = np.array([level @ level.T for level in levels])
    assert (np.diff(bounds, axis=0) <= 1e-6).all()
    assert np.allclose(bounds.diagonal(axis1=1, axis2=2), (vectors**2).sum(axis=1))


def test_prunes_most_pairs_before_exact_scoring(monkeypatch):
    block = pa.table(
        {
            "vec_id": range(4000),
            "vector": np.random.default_rng(0).integers(-99, 99, (4000, 32)).tolist(),
        }
    )
    scored_counts, original_einsum = [], np.einsum
    monkeypatch.setattr(
        np,
        "einsum",
        lambda subscripts, left, right: scored_counts.append(len(left))
        or original_einsum(subscripts, left, right),
    )
    assert nearest._search_block_pair(block[:20], block, 5).num_rows == 100
    assert sum(scored_counts) < 0.03 * 20 * 4000


@pytest.mark.parametrize(
    ("query_size", "candidate_size"),
    [(1, 10**9), (10**9, 1), (10**8, 10**8), (5, 0), (2, 2)],
)
def test_pruning_is_lossless_across_vector_magnitudes(query_size, candidate_size):
    rng = np.random.default_rng(1)
    query_vectors, candidate_vectors = (
        rng.integers(-limit, limit + 1, (150, 18)).tolist()
        for limit in (query_size, candidate_size)
    )
    blocks = (
        pa.table({"vec_id": range(150), "vector": vectors})
        for vectors in (query_vectors, candidate_vectors)
    )
    expected = brute_force_knn(
        enumerate(query_vectors), list(enumerate(candidate_vectors)), 5
    )
    assert rows(nearest._search_block_pair(*blocks, 5)) == sorted(
        (query_id, *neighbor) for query_id, _, *neighbor in expected
    )


@pytest.mark.parametrize(
    ("low", "high", "width"), [(-1, 1, 3), (-200, 200, 37), (10**8, 10**8 + 2, 20)]
)
def test_results_match_brute_force_across_blocks(spark, low, high, width):
    rng = random.Random(width)
    vectors = [
        (vec_id, [rng.randint(low, high) for _ in range(width)])
        for vec_id in range(-100, 500)
    ]
    result_df = nearest.top_inner_products(
        table(spark, VECTOR_SCHEMA, vectors[::7]),
        table(spark, VECTOR_SCHEMA, vectors),
        4,
        70,
        250,
    )
    assert rows(result_df) == brute_force_knn(vectors[::7], vectors, 4)
    assert "Join" not in get_executed_plan(result_df)


def test_handles_edge_case_vectors_and_empty_input(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [5]), (3, []), (4, [-1] * 40)]
    input_df = with_conflicting_columns(
        table(
            spark,
            VECTOR_SCHEMA,
            [*valid_rows, valid_rows[0], (None, [9]), (5, None), (6, [9, None])],
        )
    )
    assert rows(nearest.top_inner_products(input_df, input_df)) == brute_force_knn(
        valid_rows, valid_rows, 5
    )
    empty_df = table(spark, VECTOR_SCHEMA, [])
    assert (
        rows(nearest.top_inner_products(input_df, empty_df))
        == rows(nearest.top_inner_products(empty_df, empty_df))
        == []
    )


@pytest.mark.parametrize(
    "vectors", [[[2**32], [2**32]], [[2**32] * 16, [-(2**32)] * 16]]
)
def test_raises_when_score_could_overflow(vectors):
    block = pa.table({"vec_id": [1, 2], "vector": vectors})
    with pytest.raises(OverflowError):
        nearest._search_block_pair(block, block, 5)
    block = pa.table({"vec_id": [1, 2], "vector": [[2**60 + 1], [3]]})
    assert (
        nearest._search_block_pair(block, block, 5)["score"].to_pylist()
        == [3 * 2**60 + 3] * 2
    )


def test_nearest_vectors_match_reference_sql(spark, sample_data, tmp_path):
    invalid_vectors = [None, [1, None], [math.nan, 1], [math.inf, 1], [1, -math.inf]]
    edge_case_rows = [
        (0, [0.5, -0.001]),
        (-50, [-0.3, 0.1]),
        (7, [0.5, 0]),
        *((50 * n, v) for n, v in enumerate(invalid_vectors, 1)),
    ]
    pq.write_table(
        table(spark, SCHEMAS["embeddings"], edge_case_rows).toArrow(),
        tmp_path / "embeddings.parquet",
    )
    assert rows(run_reference_query(tmp_path)) == [
        (-50, 1, 7, -9856),
        (-50, 2, 0, -9881),
        (0, 1, 7, 16384),
        (0, 2, -50, -9881),
    ]
    for data_dir in (f"{sample_data}/sf0.1", str(tmp_path)):
        assert_same_table(
            queries.nearest_vectors(spark, data_dir), run_reference_query(data_dir)
        )
