"""Approximate maximum inner product search by collision counting, based on query-aware LSH (Huang et al., 2015).

Vectors are hash-partitioned by id into shards and queries into blocks; each task searches one shard for one block.
A shard's index holds one sorted array per random projection. Each query centres a window on its projected value in
every array and widens the windows instead of rehashing. Vectors that reach the collision threshold are scored exactly.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from meterhouse.operators.ordering import top_k_per_group

# Window half-width as a multiple of the search radius, and the maximum radius growth factor per iteration.
_WINDOW_FACTOR = 1.5
_RADIUS_GROWTH = 1.25

# The collision threshold is this many standard deviations below the expected count for a vector at the search radius.
_SLACK = 1.25

_MIN_RADIUS = 1e-3
_CALIBRATION_VECTORS = 16

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    skip_own: bool = True,
    projections: int = 128,
    shard_size: int = 16_384,
    block_size: int = 4096,
    seed: int = 7,
) -> DataFrame:
    """Return each query's approximate top ``k`` by inner product: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``key`` column and an array ``vector`` column; other columns are ignored. Scores are
    exact, in double precision, and ties go to the smaller id. ``skip_own`` excludes rows with the query's own id.
    Rows are dropped if their id is null, or their vector is null, zero, or has a null or non-finite component.
    Identical rows are deduplicated, and vectors of different dimensions are never compared. A query with fewer than
    ``k`` candidates returns all of them. More ``projections`` mean fewer candidates to verify at the same recall.
    """
    if min(k, projections, shard_size, block_size) < 1:
        raise ValueError(
            "k, the projections and the sizes of shards and blocks must be positive."
        )
    index_df = _filter_valid_vectors(vectors, key, vector)
    query_df = _filter_valid_vectors(queries, key, vector)
    num_shards = max(1, math.ceil(vectors.count() / shard_size))
    num_blocks = max(1, math.ceil(queries.count() / block_size))
    group_keys = ["shard", "block", "width"]
    num_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    index_df = index_df.withColumns(
        {
            "shard": _hash_partition_id(num_shards),
            "block": _explode_partition_ids(num_blocks),
        }
    ).repartition(num_partitions, *group_keys)
    query_df = query_df.withColumns(
        {
            "shard": _explode_partition_ids(num_shards),
            "block": _hash_partition_id(num_blocks),
        }
    ).repartition(num_partitions, *group_keys)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _MATCH_SCHEMA.empty_table()
        indexes = build_indexes_by_norm(*_as_matrix(shard), k, projections, seed)
        query_ids, query_matrix = _as_matrix(block)
        results = [TopK(k, query_id if skip_own else None) for query_id in query_ids]
        for index in indexes:
            for query, top_k in zip(query_matrix, results):
                index.search(query, top_k)
        ids = np.concatenate([top_k.ids for top_k in results])
        scores = np.concatenate([top_k.scores for top_k in results])
        return pa.table(
            [np.repeat(query_ids, [len(top_k.ids) for top_k in results]), ids, scores],
            schema=_MATCH_SCHEMA,
        )

    cogrouped = index_df.groupBy(*group_keys).cogroup(query_df.groupBy(*group_keys))
    matches_df = cogrouped.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    ranked_df = top_k_per_group(
        matches_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    vectors_df = df.select(
        col(key).cast("bigint").alias("id"), col(vector).alias("vector")
    )
    all_finite = (
        "forall(vector, x -> x IS NOT NULL AND abs(double(x)) < double('infinity'))"
    )
    valid_df = vectors_df.filter(
        f"id IS NOT NULL AND {all_finite} AND exists(vector, x -> x != 0)"
    )
    return valid_df.distinct().withColumn("width", size("vector"))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _as_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and vectors sorted by id, so that the index is deterministic across task retries."""
    table = table.sort_by("id")
    values = table["vector"].combine_chunks().flatten().cast(pa.float64())
    return table["id"].to_numpy(), values.to_numpy().reshape(len(table), -1)


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, rescaling first to avoid overflow or underflow when squaring extreme components."""
    max_abs = np.abs(vectors).max(axis=-1, keepdims=True)
    return np.linalg.norm(vectors / max_abs, axis=-1) * max_abs[..., 0]


def build_indexes_by_norm(
    ids: np.ndarray, vectors: np.ndarray, k: int, projections: int, seed: int
) -> list:
    """Build one index per norm bucket, largest norms first. Each bucket spans a factor of two.

    A single index would map all small-norm vectors to nearly the same point, making them indistinguishable.
    """
    dim = vectors.shape[1] + 1
    rng = np.random.default_rng(seed)
    bases = [
        np.linalg.qr(rng.standard_normal((dim, min(dim, projections)))).Q.T
        for _ in range(math.ceil(projections / dim))
    ]
    # Orthogonal directions give lower variance in collision counts than independent ones.
    directions = np.vstack(bases)[:projections] * math.sqrt(dim)
    log_norms = np.log2(_norms(vectors))
    buckets = np.floor(log_norms.max() - log_norms)
    return [
        CollisionIndex(
            ids[buckets == bucket], vectors[buckets == bucket], directions, k
        )
        for bucket in np.unique(buckets)
    ]


class TopK:
    """Tracks the ``k`` highest-scoring verified candidates for one query."""

    def __init__(self, k: int, excluded_id: int | None):
        self._k, self._own_id = k, excluded_id
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0)

    @property
    def to_beat(self) -> float:
        return self.scores[-1] if len(self.scores) == self._k else -math.inf

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        is_eligible = ~(scores < self.to_beat) & (ids != self._own_id)
        ids = np.concatenate([self.ids, ids[is_eligible]])
        scores = np.concatenate([self.scores, scores[is_eligible]])
        top_indices = np.lexsort((ids, -scores))[: self._k]
        self.ids, self.scores = ids[top_indices], scores[top_indices]


class CollisionIndex:
    """Sorted random projections of vectors augmented with an extra dimension to lie on the unit sphere.

    On the sphere, a larger inner product with a query means a smaller distance, which is what the windows measure.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, directions: np.ndarray, k: int
    ):
        self._ids = ids
        self._vectors = vectors
        self._directions = directions
        norms = _norms(vectors)
        self._scale = norms.max()
        augmented = np.column_stack(
            [vectors / self._scale, np.sqrt(1 - (norms / self._scale) ** 2)]
        )
        projected = directions @ augmented.T
        order = np.argsort(projected, axis=1)

        # Shift the arrays into disjoint value ranges and concatenate them, so one binary search covers them all.
        self._widest = 2 * math.sqrt(augmented.shape[1]) + 1
        self._origins = 4 * self._widest * np.arange(len(directions))
        self._values = (
            np.take_along_axis(projected, order, axis=1) + self._origins[:, None]
        ).ravel()
        self._members = order.ravel()
        self._array_starts = len(ids) * np.arange(len(directions))

        collision_prob = math.erf(_WINDOW_FACTOR / math.sqrt(2))
        expected_count = len(directions) * collision_prob
        self._threshold = max(
            1,
            math.floor(
                expected_count
                - _SLACK * math.sqrt(expected_count * (1 - collision_prob))
            ),
        )
        sample_queries = (vectors / norms[:, None])[
            :: max(1, len(ids) // _CALIBRATION_VECTORS)
        ]
        kth_cosines = np.sort(sample_queries @ augmented[:, :-1].T, axis=1)[
            :, -min(k + 1, len(ids))
        ]
        self._first_radius = _chord_distance(np.median(kth_cosines))

    def search(self, query: np.ndarray, top_k: TopK) -> int:
        """Update ``top_k``, growing the radius until it covers the k-th match. Return the number of vectors verified."""
        norm = _norms(query)
        max_score = norm * self._scale
        if top_k.to_beat > max_score * (1 + 1e-9):
            return 0
        centres = self._directions[:, :-1] @ (query / norm) + self._origins
        lows = highs = np.searchsorted(self._values, centres)
        collisions = np.zeros(len(self._ids), np.int64)
        verified = np.zeros(len(self._ids), bool)
        radius = self._first_radius
        while True:
            half_width = min(_WINDOW_FACTOR * radius, self._widest)
            new_bounds = np.searchsorted(
                self._values, centres - half_width
            ), np.searchsorted(self._values, centres + half_width)
            collisions, (lows, highs) = (
                self._widen(collisions, lows, highs, *new_bounds),
                new_bounds,
            )
            candidates = np.flatnonzero((collisions >= self._threshold) & ~verified)
            verified[candidates] = True
            # Sum row by row so that identical vectors get identical scores regardless of their position.
            top_k.add(
                self._ids[candidates], (self._vectors[candidates] * query).sum(axis=1)
            )
            required_radius = (
                _chord_distance(top_k.to_beat / max_score)
                if 0 < max_score < math.inf
                else math.inf
            )
            if required_radius <= radius or half_width == self._widest:
                return int(verified.sum())
            radius = min(radius * _RADIUS_GROWTH, required_radius)

    def _widen(
        self,
        collisions: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
        new_lows: np.ndarray,
        new_highs: np.ndarray,
    ) -> np.ndarray:
        """Count collisions for wider windows from the newly covered or the uncovered entries, whichever are fewer."""
        if (lows - new_lows + new_highs - highs).sum() <= len(self._members) - (
            new_highs - new_lows
        ).sum():
            return collisions + self._count([new_lows, highs], [lows, new_highs])
        array_ends = self._array_starts + len(self._ids)
        return len(self._directions) - self._count(
            [self._array_starts, new_highs], [new_lows, array_ends]
        )

    def _count(self, starts: list[np.ndarray], ends: list[np.ndarray]) -> np.ndarray:
        ranges = zip(np.concatenate(starts).tolist(), np.concatenate(ends).tolist())
        members = np.concatenate([self._members[start:end] for start, end in ranges])
        return np.bincount(members, minlength=len(self._ids))


def _chord_distance(cosine: float) -> float:
    """Convert cosine similarity to Euclidean distance on the unit sphere, with a floor of ``_MIN_RADIUS``."""
    return max(_MIN_RADIUS, math.sqrt(max(0.0, 2 - 2 * cosine)))
