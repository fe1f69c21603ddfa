"""Test that sketches and samples stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pyarrow.parquet as pq
import pytest

from meterhouse.plans.estimates import samples, sketches
from meterhouse.plans.loads.refined import table_statistics
from meterhouse.session import session_settings
from meterhouse.sources.inputs import read_raw, read_trips
from tests.compare import assert_same_rows, select, collect_tuples
from tests.samples import month_file, trip, write_inputs


def assert_near_rank(values, estimate, quantile: float, rank_error: float) -> None:
    values = sorted(values)
    assert values[0] <= estimate <= values[-1]
    assert bisect_left(values, estimate) <= (quantile + rank_error) * len(values) + 1
    assert bisect_right(values, estimate) >= (quantile - rank_error) * len(values) - 1


def test_reloading_a_file_replaces_only_its_summary(spark, tmp_path, warehouse):
    initial_dir = write_inputs(
        tmp_path / "first",
        raw_trips=[trip(file=month_file(month)) for month in (1, 2, 3)],
    )
    sketches.merge_distance_summaries(spark, initial_dir, location=warehouse)
    rows = [trip(file=month_file(1), miles=0.0), *[trip(file=month_file(2))] * 4]
    reload_dir = write_inputs(tmp_path / "later", raw_trips=rows)
    result = sketches.merge_distance_summaries(spark, reload_dir, location=warehouse)
    assert dict(collect_tuples(result.select("source_file", "trips_to_date"))) == {
        month_file(2): 4,
        month_file(3): 5,
    }


def test_duplicate_trips_do_not_change_distinct_route_estimate(spark):
    trips = spark.range(80_000).selectExpr(
        "DATE '2022-01-01' + CAST(id % 3 AS int) AS pickup_date",
        "id DIV 300 AS pickup_zone_id",
        "id % 300 AS dropoff_zone_id",
    )
    baseline = sketches.route_coverage(trips).drop("trips")
    with_duplicates = sketches.route_coverage(trips.union(trips).repartition(5)).drop(
        "trips"
    )
    assert_same_rows(collect_tuples(with_duplicates), collect_tuples(baseline))
    assert baseline.filter("grain = 'year'").first().routes_estimate == pytest.approx(
        80_000, rel=0.05
    )


def test_stored_distinct_counts_are_within_20_percent(spark, city, warehouse):
    statistics = table_statistics(spark, city, location=warehouse)
    estimates = dict(
        collect_tuples(statistics.select("column_name", "distinct_estimate"))
    )
    trusted_table = warehouse.trusted.read().toArrow()
    for name, values in zip(trusted_table.column_names, trusted_table.columns):
        exact_count = len(values.drop_null().unique())
        assert abs(estimates[name] - exact_count) <= max(0.2 * exact_count, 2), name


def test_audit_sample_depends_on_seed_not_partitioning(spark, awkward, tmp_path):
    pq.write_table(
        pq.read_table(f"{awkward}/raw_trips.parquet"),
        tmp_path / "raw_trips.parquet",
        row_group_size=100,
    )
    sampled_rows = collect_tuples(samples.audit_sample(spark, str(tmp_path), seed=1))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        assert read_raw(spark, str(tmp_path)).rdd.getNumPartitions() > 3
        assert_same_rows(
            collect_tuples(samples.audit_sample(spark, str(tmp_path), seed=1)),
            sampled_rows,
        )
    assert Counter(
        collect_tuples(samples.audit_sample(spark, str(tmp_path), seed=2))
    ) != Counter(sampled_rows)


def test_route_at_frequency_threshold_is_a_heavy_hitter(spark, tmp_path):
    rows = [trip(pu_location_id=7)] * 2 + [trip(pu_location_id=8)] + [trip()] * 997
    routes = sketches.heavy_routes(
        read_trips(spark, write_inputs(tmp_path, raw_trips=rows))
    )
    assert sorted(collect_tuples(routes)) == [(1, 2, 997, 1000), (7, 2, 2, 1000)]
