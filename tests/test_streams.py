"""Test that streams match batch results regardless of micro-batch boundaries, arrival order and restarts."""

import random
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter
from meterhouse.streaming import matching, reports
from meterhouse.streaming.runner import Pace
from tests.compare import collect_tuples
from tests.samples import trip, write_part
from tests.stops import Stopped

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def split_into_shuffled_parts(
    data_dir: str, table: str, num_parts: int = 3
) -> list[list[dict]]:
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    random.Random(7).shuffle(rows)
    return [rows[start::num_parts] for start in range(num_parts)]


def fail_before_checkpoint_commit():
    """Return a patch that fails a micro-batch after its output is written but before the checkpoint commit."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, batch_handler):
        def process_then_fail(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            raise Stopped

        return original_foreach_batch(writer, process_then_fail)

    return mock.patch.object(DataStreamWriter, "foreachBatch", failing_foreach_batch)


def run_stream_with_crash_and_restart(
    spark, job, input_dir: Path, table: str, parts, warehouse
):
    """Run one micro-batch, crash during the second, then restart and process the remaining input."""

    def run_stream():
        return job(
            spark, str(input_dir), location=warehouse.location, pace=ONE_FILE_PER_BATCH
        )

    first_part, second_part, *remaining_parts = parts
    write_part(input_dir, table, first_part)
    run_stream()
    write_part(input_dir, table, second_part)
    with fail_before_checkpoint_commit(), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_stream()
    for part in remaining_parts:
        write_part(input_dir, table, part)
    return run_stream()


def test_refunds_are_matched_across_batches_without_state_store(
    spark, tmp_path, warehouse
):
    def append_and_collect_matches(*totals: float) -> list[tuple]:
        write_part(tmp_path, "raw_trips", [trip(total=total) for total in totals])
        matches_df = matching.stream_match_refunds(
            spark, str(tmp_path), location=warehouse.location
        )
        return sorted(collect_tuples(matches_df.select("amount", "charges", "refunds")))

    assert append_and_collect_matches(0.0, float("nan")) == []
    assert append_and_collect_matches(5.0, 5.0, -7.0, 9.0) == []
    assert append_and_collect_matches(-5.0, 7.0) == [(5.0, 2, 1), (7.0, 1, 1)]
    assert append_and_collect_matches(7.0) == [(5.0, 2, 1), (7.0, 2, 1)]
    (checkpoint_dir,) = Path(warehouse.path("streams").removeprefix("file:")).iterdir()
    assert not (checkpoint_dir / "state").exists()


def test_late_arriving_trip_merges_two_busy_spells(spark, tmp_path, warehouse):
    write_part(
        tmp_path, "raw_trips", [trip("2022-05-01 10:00"), trip("2022-05-01 10:05")]
    )
    assert (
        reports.stream_zone_busy_spells(
            spark, str(tmp_path), location=warehouse
        ).count()
        == 2
    )
    write_part(tmp_path, "raw_trips", [trip("2022-05-01 10:01")])
    spells_df = reports.stream_zone_busy_spells(
        spark, str(tmp_path), location=warehouse
    )
    assert [spell.trips for spell in spells_df.collect()] == [3]


def test_empty_stream_reports_no_trips_and_restores_session_config(spark, tmp_path):
    (tmp_path / "raw_trips.parquet").mkdir()
    original_conf = spark.conf.getAll
    assert collect_tuples(reports.stream_distance_profile(spark, str(tmp_path))) == [
        (0, *[None] * 7)
    ]
    assert reports.stream_zone_demand(spark, str(tmp_path)).isEmpty()
    assert spark.conf.getAll == original_conf
