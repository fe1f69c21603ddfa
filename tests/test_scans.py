"""Test that jobs reuse aggregates instead of rescanning their input. All trips are synthetic."""

from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from meterhouse import LoadError
from meterhouse.plans.loads.refined import describe_layers
from meterhouse.plans.reports.days import daily_metrics
from meterhouse.plans.reports.longest import (
    max_measures,
    filter_longest_candidates,
    find_longest_trips,
)
from meterhouse.plans.reports.volume import volume_from_layers
from meterhouse.sources.inputs import read_raw
from meterhouse.trips.cleaning import trusted_trips
from meterhouse.warehouse.refined import DAILY_SERIES, LONGEST_TRIPS, VOLUME_SUMMARY
from tests.compare import assert_same_rows, collect_tuples
from tests.samples import month_file, trip, write_inputs

FEBRUARY, MARCH = month_file(2), month_file(3)


def capture_executed_plans(spark, action: Callable) -> list[str]:
    """Run an action and return the physical plan of each query it executed."""
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    status_store = spark._jsparkSession.sharedState().statusStore()
    spark.range(1).collect()
    listener_bus.waitUntilEmpty()
    baseline_id = status_store.executionsList().last().executionId()
    action()
    listener_bus.waitUntilEmpty()
    executions = map(
        status_store.execution,
        range(baseline_id + 1, status_store.executionsList().last().executionId() + 1),
    )
    return [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def get_max_rows_per_file(df) -> int:
    return max(pq.read_metadata(file).num_rows for file in df.inputFiles())


def test_describe_layers_scans_input_for_one_audit_and_two_writes(spark, tmp_path):
    input_dir = write_inputs(tmp_path, raw_trips=[trip(), trip(file=MARCH)])
    plans = capture_executed_plans(spark, lambda: describe_layers(spark, input_dir))
    assert sum("raw_trips.parquet" in plan for plan in plans) == 3


def test_describe_layers_keeps_raw_records_of_rejected_file(spark, tmp_path, warehouse):
    input_dir = write_inputs(
        tmp_path / "inputs", raw_trips=[trip(tip_amount=1e8), trip(file=MARCH)]
    )
    with pytest.raises(LoadError, match="tip_amount"):
        describe_layers(spark, input_dir, location=warehouse)
    assert (warehouse.raw.read().count(), warehouse.trusted.read().count()) == (2, 1)


def test_describe_layers_rejects_record_without_source_file(spark, tmp_path):
    with pytest.raises(LoadError, match="without a source_file"):
        describe_layers(
            spark, write_inputs(tmp_path, raw_trips=[trip(), trip(file=None)])
        )


def test_shared_scan_reports_match_reports_computed_from_all_trips(
    spark, data_dir, warehouse
):
    describe_layers(spark, data_dir, location=warehouse)
    trips_df = warehouse.trusted.read()
    for report, expected_df in (
        (
            VOLUME_SUMMARY,
            volume_from_layers(warehouse.raw.read(), trips_df).drop("computed_at"),
        ),
        (LONGEST_TRIPS, find_longest_trips(trips_df)),
        (DAILY_SERIES, daily_metrics(trips_df)),
    ):
        assert_same_rows(
            collect_tuples(
                warehouse.report(report).table.read().select(*expected_df.columns)
            ),
            collect_tuples(expected_df),
        )


@pytest.mark.parametrize(
    "blank", ["total_amount", "pickup_date", "distance_mi", "duration_min"]
)
def test_candidates_include_longest_trips_despite_ties_duplicates_and_nulls(
    spark, tmp_path, blank
):
    rows = [
        trip(
            f"2022-02-0{day}", miles=9.0 if day > 2 else 1.0, seconds=600 * min(day, 2)
        )
        for day in range(1, 6)
    ]
    trips_df = trusted_trips(
        read_raw(spark, write_inputs(tmp_path, raw_trips=rows * 2))
    )
    trips_df = trips_df.withColumn(blank, when(F.day("pickup_ts") != 5, col(blank)))
    candidates_df = filter_longest_candidates(
        trips_df, daily_metrics(trips_df, *max_measures())
    )
    assert candidates_df.count() < trips_df.count()
    assert_same_rows(
        collect_tuples(find_longest_trips(candidates_df)),
        collect_tuples(find_longest_trips(trips_df)),
    )
