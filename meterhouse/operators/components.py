"""Connected components for graphs and for proximity clustering of points."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, struct, xxhash64

from meterhouse.operators.batches import coalesce_batches
from meterhouse.operators.joins import broadcast_if_small, join_lookup
from meterhouse.operators.ordering import salted_sort
from meterhouse.session import pin, materialize_as_table

# Adjacency is symmetric, so only four of a grid cell's eight neighbours need checking.
_DIRECTIONS = ((1, 0), (0, 1), (1, 1), (1, -1))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to its component's smallest node, the ``root``.

    Roots have no row of their own. Uses the alternating large-star/small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): the iteration count is logarithmic in path length,
    and the number of edges never grows.
    """
    links = pin(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while not _is_star_forest(links):
        large_star = _with_min_root(links.union(links.select("root", "node"))).filter(
            "root > node"
        )
        small_star = _with_min_root(
            large_star.selectExpr("root AS node", "least(node, smallest) AS root")
        )
        relinked = small_star.selectExpr(
            "IF(root = smallest, node, root) AS node", "smallest AS root"
        )
        links = pin(relinked.distinct())
    return links


def _with_min_root(links: DataFrame) -> DataFrame:
    # Spark can split a skewed join on a high-degree node, but not a window or a join directly onto an aggregate.
    return links.join(
        broadcast_if_small(
            pin(links.groupBy("node").agg(F.min("root").alias("smallest")))
        ),
        "node",
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node is either only a root, or only a leaf with exactly one root."""
    endpoints = links.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    node_flags = endpoints.groupBy("node").agg(
        expr("any(is_leaf) AND count(*) > 1").alias("tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def cluster_nearby(
    points: DataFrame, group_cols: Sequence[str], x: str, y: str, radius: int
) -> DataFrame:
    """Cluster nearby points, giving transitively linked points the same ``cluster`` label.

    Two points are linked if they match on ``group_cols`` (null-safe) and differ by at most ``radius`` in both of
    the non-null bigint columns ``x`` and ``y``. Returns every linked point and possibly a few isolated ones.

    Avoids pairwise comparison. One sorted scan resolves nearly all points. The rest are assigned to grid cells of
    width ``radius``, where points in a cell are all linked and only links between adjacent cells need checking.
    """
    runs = materialize_as_table(_split_into_runs(points, group_cols, x, y, radius))
    left, bottom = (
        col(name) - pmod(name, lit(radius)) for name in ("_anchor_x", "_anchor_y")
    )
    gridded = runs.withColumn("node", _cell(struct(*group_cols), left, bottom))
    offsets = [pmod(x, lit(radius)).alias("u"), pmod(y, lit(radius)).alias("v")]
    edges = _find_linked_cells(
        gridded.filter("NOT _settled").select("node.*", *offsets), radius
    )
    labelled = join_lookup(gridded, connected_components(edges), ["node"], "left")
    return labelled.select(*points.columns, coalesce("root", "node").alias("cluster"))


def _split_into_runs(
    points: DataFrame, group_cols: Sequence[str], x: str, y: str, radius: int
) -> DataFrame:
    """Sort each group by ``x`` and split it into runs at gaps larger than ``radius``.

    A run is ``_settled`` if it lies inside one Arrow batch and each point links to the next. Such a run is a
    complete cluster, anchored at its first point, and is dropped if it is a singleton. All remaining points are
    their own anchors. Range partitioning spreads even a single huge group across all tasks.
    """

    def label_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            group_hashes, xs, ys = (batch[name].to_numpy() for name in ("_group", x, y))
            is_run_start = np.r_[
                True, (np.diff(group_hashes) != 0) | (np.diff(xs) > radius)
            ]
            run_ids = np.cumsum(is_run_start) - 1
            run_starts = np.flatnonzero(is_run_start)

            unlinked = np.abs(np.diff(ys)) > radius
            for name in group_cols:
                # Compare the group columns too, in case of a hash collision.
                unlinked |= (
                    np.diff(batch[name].dictionary_encode("encode").indices.to_numpy())
                    != 0
                )
            settled = np.bincount(run_ids, np.r_[False, unlinked] & ~is_run_start) == 0
            settled[[0, -1]] = False

            anchor = np.where(
                settled[run_ids], run_starts[run_ids], np.arange(len(run_ids))
            )
            for name, values in (
                ("_anchor_x", xs[anchor]),
                ("_anchor_y", ys[anchor]),
                ("_settled", settled[run_ids]),
            ):
                batch = batch.append_column(name, pa.array(values))
            yield batch.filter(~(settled & (np.bincount(run_ids) == 1))[run_ids])

    hashed = points.withColumn("_group", xxhash64(*group_cols))
    output_template = hashed.selectExpr(
        "*", "0L AS _anchor_x", "0L AS _anchor_y", "false AS _settled"
    )
    return salted_sort(hashed, ["_group", x, y]).mapInArrow(
        label_runs, output_template.schema
    )


def _cell(key: Column, left: Column, bottom: Column) -> Column:
    return struct(key.alias("key"), left.alias("left"), bottom.alias("bottom"))


def _find_linked_cells(points: DataFrame, radius: int) -> DataFrame:
    """Return pairs of adjacent cells connected by linked points; ``u`` and ``v`` are offsets within a cell.

    With offsets measured in the direction from the near cell to the far cell, a far point is within ``radius`` of
    a near point if and only if neither of its offsets is larger. A running minimum checks whether one exists.
    """
    stack_args = ", ".join(
        f"{dx}, {dy}, {far}" for dx, dy in _DIRECTIONS for far in (0, 1)
    )
    expanded = points.distinct().selectExpr(
        "*", f"stack({2 * len(_DIRECTIONS)}, {stack_args}) AS (dx, dy, far)"
    )
    expanded = expanded.selectExpr(
        "key",
        f"left - far * dx * {radius}L AS left",
        f"bottom - far * dy * {radius}L AS bottom",
        "dx",
        "dy",
        "dx * u AS along",
        "IF(far = 0, dy * v, NULL) AS near_across",
        "IF(far = 1, dy * v, NULL) AS far_across",
    )
    cell_pair_cols = ["key", "left", "bottom", "dx", "dy"]
    extremes = expanded.groupBy(*cell_pair_cols, "along").agg(
        F.max("near_across").alias("near_across"),
        F.min("far_across").alias("far_across"),
    )
    running_window = (
        Window.partitionBy(*cell_pair_cols)
        .orderBy("along")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    linked = extremes.withColumn(
        "closest", F.min("far_across").over(running_window)
    ).filter("closest <= near_across")
    key, left, bottom, dx, dy = map(col, cell_pair_cols)
    step = lit(radius).cast("bigint")
    return linked.select(
        _cell(key, left, bottom), _cell(key, left + dx * step, bottom + dy * step)
    ).toDF("a", "b")
