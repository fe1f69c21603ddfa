"""Test warehouse maintenance: corrected files, flaky publishers, multiple jobs, audits and compaction.

All file corruption, outages and invalid rows are simulated.
"""

import gzip
import io
import urllib.error
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest

from meterhouse import LoadError
from meterhouse.plans.loads import reissues
from meterhouse.plans.loads.refresh import refresh_from_publisher, refresh_warehouse
from meterhouse.session import local_frame, pin, materialize_as_table, scratch_space
from meterhouse.sources import landing
from meterhouse.sources.folders import TaskFolder
from meterhouse.streaming import matching, reports
from meterhouse.warehouse.downloads import (
    DownloadError,
    Patience,
    download,
    request_journal,
)
from meterhouse.warehouse.refined import DAILY_SERIES, REPORTS, VOLUME_SUMMARY, Report
from tests.compare import assert_same_rows, collect_tuples
from tests.samples import (
    month_file,
    make_published_file,
    trip,
    write_inputs,
    write_part,
)

MARCH, APRIL = month_file(3), month_file(4)
COMPLETE_FILE_CONTENT = make_published_file(MARCH, [trip()] * 5)["content"]


def get_data_file_mtimes(table_dir: str) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns
        for file in Path(table_dir.removeprefix("file:")).rglob("*.parquet")
    }


@pytest.mark.parametrize("job", [refresh_warehouse])
def test_truncated_file_is_loaded_once_complete(spark, tmp_path, warehouse, job):
    for content, expected_count in (
        (COMPLETE_FILE_CONTENT[:-20], 0),
        (COMPLETE_FILE_CONTENT, 5),
    ):
        job(
            spark,
            write_inputs(
                tmp_path / str(expected_count),
                published_files=[make_published_file(MARCH, content)],
            ),
            location=warehouse,
        )
        assert warehouse.trusted.read().count() == expected_count


def test_trip_is_counted_regardless_of_year_in_file_name(spark, tmp_path):
    next_year_file = make_published_file(
        "yellow_tripdata_2023-01.parquet",
        [trip("2022-12-31 23:00"), trip("2023-01-01 01:00")],
    )
    daily_df = refresh_warehouse(
        spark, write_inputs(tmp_path, published_files=[next_year_file])
    )
    assert collect_tuples(daily_df.select("pickup_date", "trips")) == [
        (date(2022, 12, 31), 1)
    ]


@pytest.mark.parametrize(
    "answer, outcome, status",
    [
        (urllib.error.HTTPError("url", 429, "slow down", {}, None), "http_error", 429),
        (urllib.error.URLError(ConnectionRefusedError()), "connection_error", None),
        (TimeoutError(), "connection_error", None),
        (
            type("ClosedEarly", (io.BytesIO,), {"length": 7})(COMPLETE_FILE_CONTENT),
            "connection_error",
            200,
        ),
        (io.BytesIO(gzip.compress(COMPLETE_FILE_CONTENT)[:-9]), "broken_archive", 200),
    ],
)
def test_failed_request_reports_outcome_and_writes_no_file(
    tmp_path, answer, outcome, status
):
    landing_dir = TaskFolder(f"file:{tmp_path}/landing")
    landing_dir.create()
    with mock.patch("urllib.request.urlopen", side_effect=[answer]) as mock_urlopen:
        result = landing._land_file(
            {"url": "https://publisher.example/x", "source_file": MARCH},
            landing_dir,
            timeout=12,
        )
    assert (
        result["outcome"],
        result["http_status"],
        mock_urlopen.call_args.kwargs,
    ) == (outcome, status, {"timeout": 12})
    assert not [file for file in tmp_path.rglob("*") if file.is_file()]


def test_download_fails_after_three_attempts(spark, warehouse):
    statuses = {
        "a.gz": iter([200]),
        "b.gz": iter([503, 429, 200]),
        "c.gz": iter([503, 503, 503, 200]),
    }
    schema = {"file_name": "string", "http_status": "int", "content": "binary"}

    def fake_fetch(requested_df):
        return local_frame(
            spark,
            schema,
            [
                (name, next(statuses[name]), COMPLETE_FILE_CONTENT)
                for (name,) in requested_df.collect()
            ],
        )

    files_df = local_frame(
        spark, {"file_name": "string"}, [(name,) for name in statuses]
    )
    with mock.patch("meterhouse.warehouse.downloads.time") as mock_time:
        with pytest.raises(
            DownloadError, match="1 files are missing.* c.gz: HTTP status 503"
        ):
            download(warehouse, files_df, fake_fetch)
        download(warehouse, files_df, fake_fetch)
    assert mock_time.sleep.call_args_list == [mock.call(120)] * 2
    landed_df = (
        request_journal(warehouse)
        .read()
        .filter("outcome = 'copied'")
        .select("file_name", "run_no", "attempt_no")
    )
    assert_same_rows(
        collect_tuples(landed_df), [("a.gz", 1, 1), ("b.gz", 1, 3), ("c.gz", 2, 1)]
    )


def test_refresh_by_url_publishes_nothing_while_a_month_is_missing_or_unreadable(
    spark, tmp_path, warehouse
):
    def run_refresh():
        return refresh_from_publisher(
            spark,
            tmp_path.as_uri(),
            months=[3, 4],
            location=warehouse,
            patience=Patience(0),
        )

    (tmp_path / f"{MARCH}.gz").write_bytes(COMPLETE_FILE_CONTENT)
    with pytest.raises(DownloadError, match="2022-04.parquet.gz: HTTP status 404"):
        run_refresh()
    assert not warehouse.trusted.table.exists()
    (tmp_path / f"{APRIL}.gz").write_bytes(COMPLETE_FILE_CONTENT[:-20])
    with pytest.raises(LoadError, match="2022-04.parquet: unreadable"):
        run_refresh()
    assert not warehouse.report(DAILY_SERIES).table.exists()
    (tmp_path / f"{APRIL}.gz").write_bytes(COMPLETE_FILE_CONTENT)
    assert run_refresh().first().trips == 10


@pytest.mark.parametrize(
    "job",
    [
        reissues.reload_trusted_files,
        reissues.failed_load_keeps_data,
        reissues.upsert_daily_series,
    ],
)
def test_rejected_base_file_fails_job(spark, tmp_path, job):
    with pytest.raises(LoadError, match="tip_amount"):
        job(spark, write_inputs(tmp_path, raw_trips=[trip(), trip(tip_amount=1e12)]))


@pytest.mark.parametrize(
    "job", [matching.stream_match_refunds, reports.stream_zone_busy_spells]
)
def test_micro_batch_does_not_rewrite_other_day_partitions(
    spark, tmp_path, warehouse, job
):
    def get_first_day_mtimes() -> dict:
        mtimes = get_data_file_mtimes(warehouse.path("live"))
        return {
            file: mtime
            for file, mtime in mtimes.items()
            if file.parent.name == "day_of_year=1"
        }

    snapshots = []
    for day in (1, 2):
        write_part(
            tmp_path,
            "raw_trips",
            [trip(f"2022-01-0{day} 12:00", total=total) for total in (5.0, -5.0)],
        )
        assert job(spark, str(tmp_path), location=warehouse).count() == day
        snapshots.append(get_first_day_mtimes())
    assert snapshots[0] == snapshots[1] != {}


def test_statistics_keep_row_count_when_only_report_size_changes(spark, warehouse):
    report = Report("remarks", "One remark.", {"remark": "string"})
    for remark in ("short", "a good deal longer"):
        warehouse.store_report(report, local_frame(spark, report.columns, [(remark,)]))
        catalog_entry = warehouse.report(report)
        catalog_entry.register()
        catalog_entry.analyze()
        assert catalog_entry.stored_row_count() == 1


def test_scratch_space_deletes_only_its_own_tables_on_exit(spark):
    def get_table_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    outer_dir = get_table_dir(materialize_as_table(spark.range(3)))
    with scratch_space(spark):
        scoped_dir = get_table_dir(materialize_as_table(spark.range(3)))
        assert scoped_dir.exists()
    assert outer_dir.exists() and not scoped_dir.exists()
