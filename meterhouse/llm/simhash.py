"""Near-duplicate detection using SimHash fingerprints and pivot-based candidate pruning.

Fingerprints are deduplicated first, so exact copies add no comparisons. The distinct ones are assigned to buckets of
bounded size such that any two within the distance threshold share a bucket. Within a bucket, each fingerprint's
Hamming distances to a fixed set of pivots are computed. By the triangle inequality, the largest difference in pivot
distances is a lower bound on a pair's distance, which prunes nearly all pairs. The remaining candidates are verified
exactly. No matches are missed, and tasks emit only the edges of a spanning forest.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    zeroifnull,
)

from meterhouse.llm.texts import (
    Words,
    apply_arrow_udf,
    slice_by_bytes,
    to_list_array,
    sanitize_text,
)
from meterhouse.operators.components import connected_components
from meterhouse.operators.joins import join_lookup, unique_column_name
from meterhouse.operators.ordering import top_k_per_group
from meterhouse.session import materialize_as_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_SCAN_CHUNK_BYTES = 128 * 1024


def with_fingerprints(
    docs: DataFrame, *, text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Shingles are ASCII-lowercased and include duplicates. A text shorter than ``shingle_words`` is a single shingle.
    Null texts and texts with no words get fingerprint 0.
    """
    fingerprint = apply_arrow_udf(
        lambda: lambda texts: _compute_fingerprints(texts, shingle_words),
        "bigint",
        sanitize_text(text),
    )
    return docs.withColumn("fingerprint", fingerprint)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(pc.ascii_lower(texts).cast(pa.string()))
    starts = words.window_starts(shingle_words)
    full_shingles = pc.binary_join_element_wise(
        *(words.spellings.take(starts + offset) for offset in range(shingle_words)), " "
    )
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < shingle_words))
    short_shingles = pc.binary_join(
        to_list_array(words.spellings, words.counts).take(short_rows), " "
    )
    shingles = (
        pa.concat_arrays([full_shingles, short_shingles])
        .cast(pa.binary())
        .to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingles)
    )

    rows = np.concatenate([words.rows[starts], short_rows])
    bit_counts = [
        np.bincount(rows * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = (
        2 * np.hstack(bit_counts) > np.bincount(rows, minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``key``, ``fingerprint`` and ``component_id`` for each document. See ``group_fingerprints``.

    Texts with no words all get fingerprint 0, so they are grouped together like any other duplicates.
    """
    fingerprints = with_fingerprints(
        docs.select(key, text), text=text, shingle_words=shingle_words
    )
    return group_fingerprints(fingerprints, key=key, max_distance=max_distance)


def group_fingerprints(
    fingerprints: DataFrame,
    *,
    key: str = "doc_id",
    max_distance: int = MAX_DISTANCE,
    pivots: int = 48,
    bucket_size: int = 2048,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component_id``, the smallest key in its connected component.

    Two fingerprints share an edge if their Hamming distance is at most ``max_distance``. Null fingerprints are
    treated as 0. Rows with a null key are grouped but never supply the component id. ``pivots`` and ``bucket_size``
    affect performance only, not the result.
    """
    if not 0 <= max_distance < 64 or bucket_size < 2**max_distance or pivots < 1:
        raise ValueError(
            "Need a distance from 0 to 63, buckets of at least 2 ** max_distance, and a pivot."
        )
    fingerprints = materialize_as_table(
        fingerprints.select(key, zeroifnull("fingerprint").alias("fingerprint"))
    )
    deduplicated = fingerprints.groupBy(col("fingerprint").alias("node")).agg(
        F.min(key).alias("first"), count("*").alias("n")
    )
    nodes = materialize_as_table(deduplicated)

    edges = _links(
        _build_candidate_buckets(nodes.select("node"), max_distance, bucket_size),
        max_distance,
        pivots,
    )
    leaves = connected_components(edges)
    members = leaves.union(leaves.select("root", "root").distinct())
    duplicates = nodes.join(members, "node", "left").filter("n > 1 OR root IS NOT NULL")
    duplicates = materialize_as_table(
        duplicates.selectExpr(
            "node AS fingerprint", "first", "coalesce(root, node) AS root"
        )
    )
    component_ids = duplicates.groupBy("root").agg(F.min("first").alias("component_id"))
    component_lookup = materialize_as_table(
        join_lookup(duplicates, materialize_as_table(component_ids), ["root"]).select(
            "fingerprint", "component_id"
        )
    )
    labeled = join_lookup(fingerprints, component_lookup, ["fingerprint"], "left")
    return labeled.withColumn("component_id", coalesce("component_id", key))


def drop_near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", **settings: int
) -> DataFrame:
    """Keep the document with the smallest key in each of the ``near_duplicate_groups``, with all its columns.

    Rows with the same key, including null, count as one document, represented by the row whose text sorts first.
    """
    groups = near_duplicate_groups(docs, key=key, text=text, **settings)
    is_canonical = bool_or(col(key).eqNullSafe(col("component_id"))).alias("stays")
    keys_to_dedup = materialize_as_table(
        groups.groupBy(key)
        .agg(is_canonical, count("*").alias("n"))
        .filter("n > 1 OR NOT stays")
    )
    unique_docs = join_lookup(
        docs, keys_to_dedup.select(key), [key], "anti", nulls_match=True
    )
    repeated_keys = keys_to_dedup.filter("stays").select(key)
    if repeated_keys.isEmpty():
        return unique_docs
    rank_col = unique_column_name("_place", docs)
    repeated_docs = join_lookup(docs, repeated_keys, [key], "semi", nulls_match=True)
    return unique_docs.union(
        top_k_per_group(repeated_docs, [key], [text], 1, rank_col).drop(rank_col)
    )


def _build_candidate_buckets(
    nodes: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Build buckets of at most ``bucket_size`` fingerprints such that any two within ``max_distance`` share one.

    With the bits split into ``max_distance + 1`` bands, two such fingerprints match exactly in at least one band.
    Buckets are keyed by a ``mask`` and the masked ``bits``. Oversized buckets are repeatedly split the same way, on
    the bits that still vary within them. Only summary statistics are aggregated until every bucket fits.
    """
    n_bands = max_distance + 1
    masks = [
        np.uint64(sum(1 << bit for bit in range(band, 64, n_bands))).view(np.int64)
        for band in range(n_bands)
    ]
    masked = nodes.selectExpr(
        "node",
        f"explode(array({', '.join(f'BIGINT({mask})' for mask in masks)})) AS mask",
    )
    varying_bits = "filter(transform(sequence(0, 63), bit -> shiftleft(1L, bit)), bit -> (varying & bit) != 0)"
    refined_masks = f"""transform(sequence(0, {max_distance}), part -> aggregate(
        filter({varying_bits}, (bit, place) -> place % {n_bands} = part), ~varying, (finer, bit) -> finer | bit))"""

    finalized_buckets = []
    while True:
        bucketed = masked.withColumn("bits", expr("node & mask"))
        varying_mask = expr("bit_or(node) ^ bit_and(node)").alias("varying")
        bucket_stats = bucketed.groupBy("mask", "bits").agg(
            count("*").alias("n"), varying_mask
        )
        oversized = materialize_as_table(
            bucket_stats.filter(f"n > {bucket_size}").selectExpr(
                "mask", "bits", f"{refined_masks} AS finer"
            )
        )
        if oversized.isEmpty():
            by_bucket = reduce(
                DataFrame.unionByName, finalized_buckets, bucketed
            ).groupBy("mask", "bits")
            return (
                by_bucket.agg(collect_list("node").alias("nodes"))
                .filter("size(nodes) > 1")
                .select("nodes")
            )
        with_refined_masks = join_lookup(bucketed, oversized, ["mask", "bits"], "left")
        finalized_buckets.append(
            with_refined_masks.filter("finer IS NULL").drop("finer")
        )
        masked = materialize_as_table(
            with_refined_masks.selectExpr("node", "explode(finer) AS mask").distinct()
        )


def _links(buckets: DataFrame, max_distance: int, pivots: int) -> DataFrame:
    """Return spanning forest edges (``a``, ``b``) connecting each bucket's near-duplicates, at most one per member."""
    pivot_values = np.random.default_rng(HASH_SEED).integers(
        2**64, size=pivots, dtype=np.uint64
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch.column(0), _SCAN_CHUNK_BYTES):
                nodes = chunk.flatten().to_numpy().view(np.uint64)
                bucket_ids = pc.list_parent_indices(chunk).to_numpy()
                unique_nodes, inverse = np.unique(
                    nodes.view(np.int64), return_inverse=True
                )
                roots = np.arange(len(unique_nodes))
                for a, b in _find_close_pairs(
                    nodes, bucket_ids, pivot_values, max_distance
                ):
                    _union_sets(roots, inverse[a], inverse[b])
                leaves = np.flatnonzero(roots != np.arange(len(roots)))
                yield pa.record_batch(
                    {"a": unique_nodes[leaves], "b": unique_nodes[roots[leaves]]}
                )

    return buckets.mapInArrow(build_edges, "a bigint, b bigint")


def _find_close_pairs(
    nodes: np.ndarray,
    bucket_ids: np.ndarray,
    pivot_values: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of same-bucket fingerprints within ``max_distance``, in batches of bounded size.

    Rows are sorted by bucket and distance to the first pivot, so each is compared only with later rows whose sort
    key is within ``max_distance`` of its own.
    """
    pivot_distances = np.bitwise_count(nodes[:, None] ^ pivot_values).view(np.int8)
    sort_keys = bucket_ids * 128 + pivot_distances[:, 0]
    order = np.argsort(sort_keys)
    pivot_distances = pivot_distances[order]
    sort_keys = np.append(sort_keys[order], np.iinfo(np.int64).max)
    rows, offset = np.arange(len(nodes)), 1
    while len(rows := rows[sort_keys[rows + offset] - sort_keys[rows] <= max_distance]):
        candidates = rows[
            np.abs(pivot_distances[rows] - pivot_distances[rows + offset]).max(axis=1)
            <= max_distance
        ]
        a = order[candidates]
        b = order[candidates + offset]
        is_match = np.bitwise_count(nodes[a] ^ nodes[b]) <= max_distance
        yield a[is_match], b[is_match]
        offset += 1


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths so every element points to its set's smallest member."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
