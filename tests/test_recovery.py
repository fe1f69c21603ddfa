"""Test recovery from repeated, failed and interrupted loads."""

import gzip
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from meterhouse import Limits, LoadError
from meterhouse.plans.loads import reissues
from meterhouse.plans.loads.refined import rebuild_stored_reports
from meterhouse.plans.loads.refresh import refresh_from_publisher
from meterhouse.plans.reports.days import daily_metrics
from meterhouse.session import local_frame
from meterhouse.sources.inputs import read_raw
from meterhouse.warehouse.raw import (
    with_delivery_defaults,
    count_deliveries,
    load_deliveries,
    load_landed,
)
from meterhouse.warehouse.refined import DAILY_SERIES
from meterhouse.warehouse.trusted import load_pending
from tests.compare import assert_same_rows, collect_tuples
from tests.samples import month_file, make_published_file, trip, write_inputs

JANUARY, FEBRUARY, MARCH = (month_file(month) for month in (1, 2, 3))


def rows_per_file(layer) -> dict[str, int]:
    return dict(collect_tuples(layer.read().groupBy("source_file").count()))


@pytest.fixture
def three_months(tmp_path) -> str:
    """Write three monthly files with one, two and three valid trips, as both raw and published inputs."""
    trips_by_file = {
        month_file(month): [trip(f"2022-0{month}-05", file=month_file(month))] * month
        for month in (1, 2, 3)
    }
    return write_inputs(
        tmp_path / "three",
        raw_trips=[row for rows in trips_by_file.values() for row in rows],
        published_files=[
            make_published_file(name, rows) for name, rows in trips_by_file.items()
        ],
    )


def test_reload_preserves_rows_ids_and_load_times_of_other_files(
    spark, awkward, warehouse
):
    def collect_unaffected_rows(layer) -> list[tuple]:
        # June's second part shares a partition with a reissued file.
        return collect_tuples(
            layer.read().filter(
                col("source_file").isin(month_file(6), month_file(6, 2), "")
            )
        )

    load_deliveries(warehouse, read_raw(spark, awkward))
    load_pending(warehouse, read_raw(spark, awkward))
    raw_before = collect_unaffected_rows(warehouse.raw)
    trusted_before = collect_unaffected_rows(warehouse.trusted)

    reissues.reload_raw_files(spark, awkward, location=warehouse)
    reissues.reload_trusted_files(spark, awkward, location=warehouse)
    assert_same_rows(collect_unaffected_rows(warehouse.raw), raw_before)
    assert_same_rows(collect_unaffected_rows(warehouse.trusted), trusted_before)


def test_failing_job_is_retried_twice_without_blocking_other_files(
    spark, three_months, warehouse
):
    load_deliveries(warehouse, read_raw(spark, three_months))
    doubled_df = with_delivery_defaults(
        read_raw(spark, three_months).union(read_raw(spark, three_months))
    )
    attempted_partitions = []

    def read_batch_with_failure(batch):
        attempted_partitions.extend(batch.partitions)
        failing_expr = when(
            col("source_file") == FEBRUARY, raise_error("disk full")
        ).otherwise(1)
        return batch.own_rows(doubled_df).withColumn("vendor_id", failing_expr)

    with pytest.raises(LoadError, match="Gave up"):
        warehouse.raw.load(count_deliveries(doubled_df), read_batch_with_failure)
    assert attempted_partitions.count("2022-02") == 3
    assert rows_per_file(warehouse.raw) == {JANUARY: 2, FEBRUARY: 2, MARCH: 6}


def test_existing_rows_are_preserved_when_landed_file_is_missing_or_corrupt(
    spark, three_months, warehouse
):
    load_deliveries(warehouse, read_raw(spark, three_months))
    landing_dir = Path(warehouse.landing.removeprefix("file:"))
    landing_dir.mkdir()
    # Deliberately write an incomplete Parquet file.
    (landing_dir / JANUARY).write_bytes(b"PAR1 and nothing else")

    files_df = local_frame(
        spark,
        {"source_file": "string", "reason": "string"},
        [(JANUARY, None), (FEBRUARY, None)],
    )
    reasons = dict(
        collect_tuples(load_landed(warehouse, files_df).select("source_file", "reason"))
    )
    assert reasons[JANUARY].startswith("unreadable") and reasons[FEBRUARY].startswith(
        "missing"
    )
    assert rows_per_file(warehouse.raw) == {JANUARY: 1, FEBRUARY: 2, MARCH: 3}


def test_refresh_fetches_another_year_by_url(spark, tmp_path, warehouse):
    content = make_published_file(
        "", [trip("2023-06-17 08:00"), trip("2022-06-17 08:00")]
    )["content"]
    (tmp_path / "yellow_tripdata_2023-01.parquet.gz").write_bytes(content)
    (tmp_path / "yellow_tripdata_2023-02.parquet.gz").write_bytes(
        gzip.compress(content)
    )

    daily_df = refresh_from_publisher(
        spark, tmp_path.as_uri(), months=[1, 2], location=warehouse, limits=Limits(2023)
    )
    assert collect_tuples(daily_df.select("pickup_date", "trips")) == [
        (date(2023, 6, 17), 2)
    ]

    summary_df = rebuild_stored_reports(
        spark, warehouse.location, day=date(2023, 6, 17)
    )
    assert summary_df.filter("report = 'day_activity'").first().headline == 2


def test_daily_series_upsert_matches_full_rebuild(spark, awkward, warehouse):
    actions = {
        row.action
        for row in reissues.upsert_daily_series(
            spark, awkward, location=warehouse
        ).collect()
    }
    assert actions == {"inserted", "updated", "deleted", "unchanged"}
    rebuilt_rows = collect_tuples(daily_metrics(warehouse.trusted.read()))
    assert_same_rows(
        collect_tuples(warehouse.report(DAILY_SERIES).table.read()), rebuilt_rows
    )

    rerun_df = reissues.upsert_daily_series(spark, awkward, location=warehouse.location)
    assert {row.action for row in rerun_df.collect()} == {"unchanged"}
    assert_same_rows(collect_tuples(rerun_df.drop("action")), rebuilt_rows)
