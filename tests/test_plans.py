"""Query plan checks for performance on large tables: column pruning, few shuffles, codegen and sorted files."""

import re
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import broadcast, col, lit

from meterhouse.jobs import all_jobs
from meterhouse.operators import joins
from meterhouse.operators.batches import deduplicate_within_batches
from meterhouse.plans.analytics.revenue import revenue_rollup
from meterhouse.plans.quality.profiles import check_constraints
from meterhouse.plans.quality.reconciliation import fare_reconciliation
from meterhouse.plans.quality.rules import (
    rejects_by_rule,
    speed_outliers,
    threshold_sensitivity,
)
from meterhouse.plans.reports.questions import answer_questions
from meterhouse.plans.steps.columns import project_trusted
from meterhouse.schemas import DROPOFF, PICKUP
from meterhouse.session import run_together, session_settings, shared_folder
from meterhouse.sources.inputs import read_input, read_raw
from meterhouse.sources.landing import filter_not_landed
from meterhouse.trips.validity import DEFAULT_LIMITS
from meterhouse.warehouse.raw import load_deliveries
from meterhouse.warehouse.trusted import load_pending, build_trusted_trips
from tests.compare import explain_plan, collect_tuples
from tests.samples import month_file

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_BYTES = 8000


@pytest.fixture
def fixed_plans(spark):
    """Disable adaptive query execution so that plans can be inspected without being run."""
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def max_method_size(df) -> int:
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain_plan(df, "codegen")))
    )


def count_shuffled_rows(df, column: str) -> int:
    """Run a non-adaptive query and count the rows written by shuffles that include the column."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    row_count = 0
    for node in nodes:
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange" and column in list(node.schema().names()):
            row_count += node.metrics().apply("shuffleRecordsWritten").value()
    return row_count


def test_large_landed_file_list_does_not_shuffle_content_of_skipped_files(
    spark, city, fixed_plans
):
    published_df = read_input(spark, city, "published_files")
    pending_names = [
        name for (name,) in collect_tuples(published_df.select("file_name"))
    ][:3]
    landed_df = published_df.filter(~col("file_name").isin(pending_names)).selectExpr(
        "replace(file_name, '.gz') AS file_name"
    )
    with mock.patch.object(joins, "BROADCAST_BYTES", 0):
        new_files_df = filter_not_landed(published_df, landed_df)
    assert count_shuffled_rows(new_files_df, "content") == 3
    assert sorted(row.file_name for row in new_files_df.collect()) == sorted(
        pending_names
    )


def test_refund_matching_shuffles_only_refunds_and_their_trips(
    spark, city, fixed_plans
):
    refund_count = read_raw(spark, city).filter("total_amount < 0").count()
    assert (
        0
        < count_shuffled_rows(
            all_jobs()["net_revenue_after_refunds"](spark, city), "vendor_id"
        )
        <= 2 * refund_count
    )


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_trips",
        "longest_by_distance",
        "longest_by_duration",
        "union_labelled",
        "longest_trips_per_day",
    ],
)
def test_longest_and_duplicate_trip_jobs_use_single_scan(spark, city, name):
    plan = explain_plan(all_jobs()[name](spark, city))
    assert plan.count("ReadSchema") == 1 and not re.search("ExistingRDD|Subquery", plan)


def test_scoring_materializes_trips_once(spark, city):
    scratch_dirs_before = set(Path(shared_folder(spark)).glob("scratch-*"))
    all_jobs()["score_suspicious_trips"](spark, city)
    assert (
        len(set(Path(shared_folder(spark)).glob("scratch-*")) - scratch_dirs_before)
        == 1
    )


def test_cleaning_uses_no_shuffles_or_python_udfs(spark, city):
    plan = explain_plan(
        build_trusted_trips(read_raw(spark, city), DEFAULT_LIMITS, first_id=1)
    )
    assert not re.search("Exchange|Python|Arrow", plan)
    assert f"GreaterThanOrEqual({PICKUP}" in plan


@pytest.mark.parametrize(
    "job", [answer_questions, rejects_by_rule, threshold_sensitivity, speed_outliers]
)
def test_report_reads_only_validated_columns_in_single_scan(spark, city, job):
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", explain_plan(job(spark, city)))
    assert re.findall(r"(\w+):", schema) == [
        PICKUP,
        DROPOFF,
        "trip_distance",
        "total_amount",
    ]


@pytest.mark.parametrize(
    "job",
    [
        project_trusted,
        revenue_rollup,
        fare_reconciliation,
        check_constraints,
        threshold_sensitivity,
    ],
)
def test_widest_queries_stay_under_jit_method_size_limit(spark, city, fixed_plans, job):
    assert max_method_size(job(spark, city)) < MAX_COMPILED_BYTES


def test_trusted_load_stays_under_jit_method_size_limit(spark, city, fixed_plans):
    raw_df = read_raw(spark, city)
    accepted_df = raw_df.join(
        broadcast(raw_df.select("source_file").distinct()), "source_file", "semi"
    )
    assert (
        max_method_size(build_trusted_trips(accepted_df, DEFAULT_LIMITS, first_id=1))
        < MAX_COMPILED_BYTES
    )


def test_source_file_lookup_prunes_other_month_partitions(spark, city, warehouse):
    load_deliveries(warehouse, read_raw(spark, city))
    june_file_df = spark.range(1).select(lit(month_file(6)).alias("source_file"))
    assert {
        file.split("/")[-2]
        for file in warehouse.raw.table.rows_of(june_file_df).inputFiles()
    } == {"file_group=2022-06"}


def test_batch_deduplication_keeps_one_copy_per_task(spark):
    df = spark.range(0, 90_000, numPartitions=3).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS value", "'N' AS flag"
    )
    assert deduplicate_within_batches(df).count() == 60_000 + 3


def test_concurrent_loads_restore_session_config(spark, awkward, warehouse):
    original_conf = spark.conf.getAll
    raw_df = read_raw(spark, awkward)
    run_together(
        spark,
        [
            lambda: load_deliveries(warehouse, raw_df),
            lambda: load_pending(warehouse, raw_df),
        ],
    )
    assert spark.conf.getAll == original_conf
