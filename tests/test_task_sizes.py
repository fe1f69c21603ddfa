"""Test that larger inputs increase the task count rather than the task size. All trips are synthetic."""

import uuid
from collections import Counter
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meterhouse import session
from meterhouse.jobs import all_jobs
from meterhouse.operators.constraints import require_primary_key
from meterhouse.plans.quality.reconciliation import reconcile_layers
from meterhouse.plans.quality.stored import count_violations
from meterhouse.schemas import PICKUP
from meterhouse.session import session_settings
from meterhouse.sources.inputs import INPUT_TABLES, read_raw
from tests.compare import collect_tuples
from tests.samples import trip, write_inputs, write_part

PARTS, PART_ROWS = 6, 500


@pytest.fixture
def parts(spark, tmp_path, monkeypatch):
    """Write input files that Spark would pack into one task, although each reaches ``SMALL_TASK_BYTES``."""
    pickups = [
        datetime(2022, 2, 28) - timedelta(hours=step) for step in range(PART_ROWS)
    ]
    for _ in range(PARTS):
        write_part(tmp_path, "raw_trips", map(trip, pickups))
    part_bytes = (tmp_path / "raw_trips.parquet/000.parquet").stat().st_size
    monkeypatch.setattr(session, "SMALL_TASK_BYTES", part_bytes, raising=False)
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        yield str(tmp_path)


@pytest.fixture
def row_group(tmp_path, monkeypatch):
    """Write a file and its reissue, each as one row group with few bytes but enough rows for several tasks."""
    pickups = [
        datetime(2022, 6, 30) - timedelta(hours=step)
        for step in range(PARTS * PART_ROWS)
    ]
    monkeypatch.setattr(session, "SMALL_TASK_ROWS", PART_ROWS)
    monkeypatch.setattr(session, "MAX_TASK_ROWS", 3 * PART_ROWS, raising=False)
    reissued_rows = [trip(pickup, total=7.0, revision=1) for pickup in pickups]
    return write_inputs(
        tmp_path / "inputs", raw_trips=map(trip, pickups), reissued_trips=reissued_rows
    )


@pytest.fixture
def interleaved(tmp_path, monkeypatch):
    """Provide a function that writes one row group interleaving rows from ``OPEN_FILES_PER_TASK`` source files."""
    monkeypatch.setattr(session, "SMALL_TASK_ROWS", PART_ROWS)
    monkeypatch.setattr(session, "MAX_TASK_ROWS", 3 * PART_ROWS)
    year_month_offsets = (
        divmod(index % session.OPEN_FILES_PER_TASK, 12)
        for index in range(PARTS * PART_ROWS)
    )
    files = [
        f"yellow_tripdata_{2022 + year}-{month + 1:02d}.parquet"
        for year, month in year_month_offsets
    ]
    return lambda **overrides: write_inputs(
        tmp_path / "inputs", raw_trips=[trip(file=file, **overrides) for file in files]
    )


def assert_one_write_task_per_part(layer) -> None:
    rows_by_task = Counter()
    for file in Path(layer.table.path.removeprefix("file:")).glob("*/*.parquet"):
        rows_by_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    assert list(rows_by_task.values()) == [PART_ROWS] * PARTS


def assert_sorted_within_parts(warehouse) -> None:
    files = Path(warehouse.trusted.table.path.removeprefix("file:")).glob("*/*.parquet")
    dates_per_file = [
        pq.read_table(file, columns=["pickup_date"])["pickup_date"].to_pylist()
        for file in files
    ]
    assert list(map(len, dates_per_file)) == [PART_ROWS] * PARTS
    assert all(dates == sorted(dates) for dates in dates_per_file)
    require_primary_key(warehouse.trusted.read(), "trip_id")


def run_with_stage_metrics(spark, action: Callable) -> tuple:
    """Run an action and return its result along with the metrics of each stage it ran."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return result, [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


@pytest.mark.parametrize(
    "own, applied",
    [("1g", 2**24), ("134217728b", 2**24), ("2MB", 2**21), ("4096", 4096)],
)
def test_small_tasks_never_increases_max_partition_bytes(spark, own, applied):
    key = "spark.sql.files.maxPartitionBytes"
    with session_settings(spark, {key: own}):
        with session.small_tasks(spark):
            assert spark.conf.get(key) == str(applied)
        assert spark.conf.get(key) == own


def test_duplicate_key_check_scales_task_count_with_row_count(
    spark, parts, monkeypatch
):
    monkeypatch.setattr(session, "SMALL_TASK_ROWS", 100, raising=False)
    violations, stages = run_with_stage_metrics(
        spark,
        lambda: collect_tuples(count_violations(read_raw(spark, parts), [], PICKUP)),
    )
    row_count = PARTS * PART_ROWS
    assert violations == [
        (PICKUP, "not_null", row_count, 0),
        (PICKUP, "unique", row_count, row_count - PART_ROWS),
    ]
    assert {PARTS, row_count // 100} <= {stage.numTasks() for stage in stages}


def test_reconciliation_trip_id_check_scales_task_count_with_row_count(
    spark, parts, monkeypatch
):
    monkeypatch.setattr(session, "SMALL_TASK_ROWS", 100)
    daily_rows, stages = run_with_stage_metrics(
        spark, lambda: reconcile_layers(spark, parts).collect()
    )
    row_count = PARTS * PART_ROWS
    assert sum(row.trusted_rows for row in daily_rows) == row_count
    assert all(row.balanced for row in daily_rows)
    assert row_count // 100 in {
        stage.numTasks() for stage in stages if stage.shuffleReadRecords() == row_count
    }


@pytest.mark.parametrize(
    "name",
    [
        "build_refined",
        "describe_layers",
        "failed_load_keeps_data",
        "reconcile_layers",
        "reload_trusted_files",
        "table_statistics",
    ],
)
def test_jobs_that_load_trusted_table_sort_in_small_tasks(
    spark, parts, warehouse, name
):
    for table in INPUT_TABLES.keys() - {"raw_trips"}:
        write_part(Path(parts), table, [])
    all_jobs()[name](spark, parts, location=warehouse.location)
    assert_sorted_within_parts(warehouse)


@pytest.mark.parametrize(
    "name",
    [
        "build_refined",
        "describe_layers",
        "failed_load_keeps_data",
        "reload_trusted_files",
        "table_statistics",
    ],
)
def test_jobs_sort_large_row_group_in_multiple_tasks(spark, row_group, warehouse, name):
    all_jobs()[name](spark, row_group, location=warehouse.location)
    assert_sorted_within_parts(warehouse)


def test_describe_layers_loads_interleaved_source_files_in_small_tasks(
    spark, interleaved, warehouse
):
    tables = all_jobs()["describe_layers"](
        spark, interleaved(), location=warehouse
    ).collect()
    assert [table.row_count for table in tables if table.layer != "refined"] == [
        PARTS * PART_ROWS
    ] * 2
    assert_one_write_task_per_part(warehouse.raw)
