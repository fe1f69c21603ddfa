"""Test the generic operators against brute-force reference implementations."""

import heapq
import math
import random
import re
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import accumulate as running_sums
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list

from meterhouse.operators import components, graphs
from meterhouse.operators.clipping import clip_outliers
from meterhouse.operators.intervals import daily_peak_overlap
from meterhouse.operators.joins import join_lookup, estimate_size_bytes
from meterhouse.operators.ordering import (
    PARTITION_ID,
    with_running_aggregate,
    with_global_row_number,
    sort_with_partition_index,
)
from meterhouse.operators.sampling import sample_per_group
from meterhouse.session import local_frame
from tests.compare import assert_same_rows, explain_plan, select, collect_tuples

EDGE_COLUMNS = {"source": "bigint", "target": "bigint", "weight": "bigint"}


def reference_components(nodes, edges) -> list[set]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return list(
        {min(component): component for component in component_by_node.values()}.values()
    )


def reference_page_rank(edges, damping=0.85) -> dict:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[nodes.index(target), nodes.index(source)] += weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    teleport = np.full(len(nodes), 1 - damping) / max(len(nodes), 1)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damping * transitions / transitions.sum(axis=0),
                teleport,
            ),
        )
    )


def dijkstra_paths(edges) -> list[tuple]:
    adjacency, paths = defaultdict(list), []
    for source, target, weight in edges:
        adjacency[source].append((target, weight))
    for origin in list(adjacency):
        queue, shortest = [(0, 0, origin)], {}
        while queue:
            cost, hops, node = heapq.heappop(queue)
            if node not in shortest:
                shortest[node] = (cost, hops)
                for target, weight in adjacency[node]:
                    heapq.heappush(queue, (cost + weight, hops + 1, target))
        paths += [
            (origin, node, *cost_and_hops)
            for node, cost_and_hops in shortest.items()
            if node != origin
        ]
    return paths


def reference_sigma_clip(values: list[float], num_stddevs: float) -> tuple:
    remaining = values
    while len(remaining) > 1:
        mean, max_deviation = statistics.mean(
            remaining
        ), num_stddevs * statistics.stdev(remaining)
        inliers = [value for value in remaining if abs(value - mean) <= max_deviation]
        if len(inliers) == len(remaining):
            return (
                len(values),
                len(remaining),
                mean - max_deviation,
                mean + max_deviation,
            )
        remaining = inliers
    return len(values), 1, None, None


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_above_broadcast_threshold_is_salted_and_matches_plain_join(spark, how):
    df = spark.range(0, 900, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id % 40, 7)) AS key", "id"
    )
    lookup = spark.range(20).selectExpr("id AS key", "id * 2 AS twice")
    salted = join_lookup(df, lookup, ["key"], how, broadcast_bytes=0)
    assert "SortMergeJoin" in explain_plan(salted) and "_salt" in explain_plan(salted)
    for joined in (salted, join_lookup(df, lookup, ["key"], how)):
        assert_same_rows(
            collect_tuples(joined), collect_tuples(df.join(lookup, "key", how))
        )


def test_salted_join_replicates_only_hot_keys(spark):
    lookup = spark.range(30_000).selectExpr("id AS key", "id * 2 AS _salt")
    uniform = spark.range(0, 30_000, numPartitions=6).selectExpr("id AS key")
    assert "Generate" not in explain_plan(
        join_lookup(uniform, lookup, ["key"], broadcast_bytes=0)
    )

    skewed = uniform.selectExpr("IF(key % 3 = 0, 5, key) AS key")
    joined = join_lookup(skewed, lookup, ["key"], broadcast_bytes=0)
    # One hash bucket holds a third of the rows, so it gets a third of the session's 32 salt values.
    assert re.search(
        r"explode\(sequence.*keys: \[\d+\], values: \[11\]", explain_plan(joined)
    )
    assert collect_tuples(
        joined.selectExpr("count(*)", "count_if(_salt = 2 * key)")
    ) == [(30_000, 30_000)]


def test_size_estimate_accounts_for_long_strings(spark):
    assert (
        estimate_size_bytes(
            spark.range(10).selectExpr("struct(repeat('x', 100000) AS name) AS zone")
        )
        > 1_000_000
    )


def test_skewed_sort_key_is_spread_across_partitions(spark):
    df = spark.range(0, 600_000, numPartitions=6).selectExpr(
        "IF(id % 4 = 0, id, 77) AS value", "sha2(string(id), 256) AS text"
    )
    partition_sizes = [
        size
        for _, size in sort_with_partition_index(df, ["value"])
        .groupBy(PARTITION_ID)
        .count()
        .collect()
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)
    numbered = (
        with_global_row_number(df, ["value"], "no")
        .select("no", "value")
        .toArrow()
        .sort_by("no")
    )
    assert numbered["no"].to_pylist() == list(range(1, 600_001))
    assert (np.diff(numbered["value"].to_numpy()) >= 0).all()


def test_running_sums_carry_across_partitions(spark, small_partitions):
    df = (
        spark.range(500)
        .selectExpr("(id * 37) % 500 AS position")
        .withColumn("amount", col("position") % 7 - 2)
    )
    result = sorted(
        collect_tuples(with_running_aggregate(df, ["position"], ["amount"]))
    )
    assert [amount for _, amount in result] == list(
        running_sums(position % 7 - 2 for position in range(500))
    )


def test_peak_overlap_of_intervals_that_span_days(spark):
    rng = random.Random(4)
    base_time = datetime(1969, 12, 29)
    starts = [base_time + timedelta(hours=rng.randrange(200)) for _ in range(60)]
    spans = [
        (start, start + timedelta(hours=rng.choice([0, 1, 5, 24, 70])))
        for start in starts
    ]
    peak_by_day = {}
    for instant in (base_time + timedelta(hours=hour) for hour in range(300)):
        overlap_count = sum(start <= instant < end for start, end in spans)
        if overlap_count > peak_by_day.get(instant.date(), (0,))[0]:
            peak_by_day[instant.date()] = (overlap_count, instant)
    string_rows = [tuple(map(str, span)) for span in spans]
    intervals = local_frame(
        spark, {"a": "timestamp_ntz", "b": "timestamp_ntz"}, string_rows
    )
    assert_same_rows(
        collect_tuples(daily_peak_overlap(intervals, "a", "b")),
        [(day, *peak) for day, peak in peak_by_day.items()],
    )


def test_duplicate_and_unique_rows_are_sampled_with_equal_probability(spark):
    # In each of 400 groups, value 0 appears six times and values 6 to 9 appear once each.
    df = spark.range(4000).selectExpr(
        "id DIV 10 AS grp", "IF(id % 10 < 6, 0, id % 10) AS value", "id"
    )
    sampled_rows = collect_tuples(
        sample_per_group(df, ["grp"], 5, "id", seed=11).select("grp", "value")
    )
    counts = Counter(value for _, value in sampled_rows)
    assert counts[0] == pytest.approx(1200, abs=65)
    assert all(counts[value] == pytest.approx(200, abs=40) for value in range(6, 10))
    assert (
        max(count for (_, value), count in Counter(sampled_rows).items() if value) == 1
    )


def test_connected_components_of_long_chains_and_random_graphs(spark):
    rng = random.Random(9)
    chain = rng.sample(range(1000, 1600), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((rng.randrange(300), rng.randrange(300)) for _ in range(220)),
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    result = components.connected_components(
        local_frame(spark, {"a": "bigint", "b": "bigint"}, edges)
    )
    assert_same_rows(
        collect_tuples(result),
        [
            (node, min(component))
            for component in expected
            for node in component - {min(component)}
        ],
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_cluster_nearby_matches_pairwise_comparison(spark, small_partitions, seed):
    rng, radius = random.Random(seed), 10
    scattered = [
        (rng.choice([1, None]), rng.randrange(-150, 150), rng.randrange(-60, 60))
        for _ in range(600)
    ]
    sparse = [(2, rng.randrange(6000), rng.randrange(25)) for _ in range(400)]
    chain = [(3, 3000 + 10 * step, -10 * step) for step in range(700)]
    points = [
        (point_id, *point)
        for point_id, point in enumerate([*scattered, *scattered[:20], *sparse, *chain])
    ]
    edges = [
        (a[0], b[0])
        for a, b in combinations(points, 2)
        if a[1] == b[1] and max(abs(a[2] - b[2]), abs(a[3] - b[3])) <= radius
    ]
    expected = [
        sorted(component)
        for component in reference_components(range(len(points)), edges)
        if len(component) > 1
    ]

    points_df = local_frame(
        spark, dict.fromkeys(("no", "kind", "x", "y"), "bigint"), points
    )
    candidates = components.cluster_nearby(points_df, ["kind"], "x", "y", radius)
    clusters = candidates.groupBy("cluster")
    result = [
        sorted(members)
        for _, members in clusters.agg(collect_list("no")).collect()
        if len(members) > 1
    ]
    assert sorted(result) == sorted(expected)
    assert candidates.count() < len(points)


@pytest.mark.parametrize("shape", ["tangle", "star"])
def test_graph_algorithms_match_reference_and_stop_on_convergence(spark, shape):
    rng = random.Random(6)
    pairs = {
        (rng.randrange(12) if shape == "tangle" else 0, rng.randrange(15))
        for _ in range(45)
    }
    edges = [(*pair, rng.choice([1, 2, 3, 9])) for pair in sorted(pairs)]
    edges_df = local_frame(spark, EDGE_COLUMNS, edges)
    assert_same_rows(
        collect_tuples(graphs.shortest_paths(edges_df)), dijkstra_paths(edges)
    )
    with mock.patch.object(graphs, "pin", wraps=graphs.pin) as checkpoint_spy:
        assert dict(collect_tuples(graphs.page_rank(edges_df))) == pytest.approx(
            reference_page_rank(edges), abs=1e-12
        )
    assert checkpoint_spy.call_count <= 16


def test_sigma_clipping_iterates_until_bounds_converge(spark):
    rng = random.Random(8)
    groups = {
        "nested": [rng.gauss(0, 1) for _ in range(400)]
        + [3.0**power for power in range(2, 9)],
        "lone": [5.0],
        "equal": [0.1] * 30,
        "equal but one": [0.1] * 30 + [7.0],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    result = collect_tuples(
        clip_outliers(
            local_frame(spark, {"name": "string", "value": "double"}, rows),
            "name",
            "value",
            4,
        )
    )
    assert {name: stats for name, *stats in result} == {
        name: pytest.approx(reference_sigma_clip(values, 4))
        for name, values in groups.items()
    }
