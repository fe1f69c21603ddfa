"""Test nearest neighbour search against a brute-force reference."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from meterhouse.llm.neighbours import TopK, build_indexes_by_norm, nearest_neighbours
from tests.compare import explain_plan, collect_tuples

VECTOR_COLUMNS = "vec_id bigint, embedding array<double>"


def checked_recall(
    results: list[tuple], vectors: np.ndarray, query_ids, k: int
) -> float:
    """Validate the length, order and scores of each query's neighbour list, and return recall@k."""
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(results):
        neighbours_by_query[query_id].append((-score, vec_id))
        assert rank == len(neighbours_by_query[query_id]) and vec_id != query_id
        assert score == pytest.approx(
            vectors[query_id] @ vectors[vec_id], rel=1e-12, abs=1e-15
        )
    assert sorted(neighbours_by_query) == list(query_ids)

    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        assert neighbours == sorted(neighbours) and len(neighbours) == k
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        hits += len({vec_id for _, vec_id in neighbours} & set(np.argsort(-scores)[:k]))
    return hits / k / len(neighbours_by_query)


def random_vectors(distribution: str, count: int = 4000) -> np.ndarray:
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((count, 48))
    if distribution == "clustered":
        vectors = (
            0.2 * vectors + rng.standard_normal((40, 48))[rng.integers(40, size=count)]
        )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        vectors * rng.lognormal(0, 1.5, (count, 1))
        if distribution == "unequal lengths"
        else vectors
    )


@pytest.mark.parametrize("shape", ["even", "clustered", "unequal lengths"])
def test_recall_meets_threshold_across_shards_and_blocks(spark, shape):
    vectors = random_vectors(shape)
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    )
    result_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        10,
        shard_size=1500,
        block_size=120,
    )
    assert "Join" not in explain_plan(result_df)
    assert (
        checked_recall(
            collect_tuples(result_df), vectors, range(0, len(vectors), 20), 10
        )
        >= 0.95
    )


@pytest.mark.parametrize(
    "shape, share", [("even", 0.12), ("clustered", 0.04), ("unequal lengths", 0.06)]
)
def test_collision_counting_prunes_most_candidates(shape, share):
    vectors = random_vectors(shape, 8000)
    indexes = build_indexes_by_norm(
        np.arange(len(vectors)), vectors, k=10, projections=128, seed=1
    )
    verified_count = 0
    for query_id in range(50):
        top_k = TopK(10, query_id)
        verified_count += sum(
            index.search(vectors[query_id], top_k) for index in indexes
        )
    assert verified_count / 50 < share * len(vectors)


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [nan, 1.0],
        [inf, 1.0],
        [-inf, 1.0],
        [None, 1.0],
        [1.0, 0.0, 0.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-9.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [1e-200, 0.0]),
        (4, [1e150, 1.0]),
    ]
    vectors_df = spark.createDataFrame(
        [*valid_rows, (None, [5.0, 5.0]), *enumerate(invalid_vectors, 10)],
        VECTOR_COLUMNS,
    )
    vectors_df = vectors_df.selectExpr("*", "'clash' AS shard", "1 AS score")
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert sorted(collect_tuples(result_df)) == [
        (0, 1, 4, 1e150),
        (0, 2, 2, 2.0),
        (0, 3, 3, 1e-200),
        (0, 4, 1, -9.0),
    ]


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    vectors_df = spark.range(3000).selectExpr(
        "id AS vec_id", "array(0.3D, 0.1D, IF(id % 3 = 0, 0.7D, -0.2D)) AS embedding"
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 3"), 4, shard_size=500
    )
    assert [row[2] for row in sorted(collect_tuples(result_df))] == [0, 6, 9, 12]
    with_self_match_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 3"), 2, skip_own=False
    )
    assert [row[2] for row in sorted(collect_tuples(with_self_match_df))] == [0, 3]


def test_returns_no_rows_without_candidates_or_queries(spark):
    df = spark.createDataFrame([(0, [1.0])], VECTOR_COLUMNS)
    for vectors_df, queries_df in ((df.limit(0), df), (df, df.limit(0)), (df, df)):
        assert nearest_neighbours(vectors_df, queries_df, 3).collect() == []
