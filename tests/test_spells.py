"""Test micro-batch reads and writes in the zone busy spells stream. All trips are synthetic."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from meterhouse.streaming.reports import stream_zone_busy_spells
from tests.samples import trip, write_inputs, write_part


def make_morning_pickups(*days: int, minute: int = 0) -> list[dict]:
    """Build ten trips, six minutes apart, for each of five zones on the given days of January."""
    pickups = [
        datetime(2022, 1, day, 9, minute) + timedelta(minutes=6 * step)
        for day in days
        for step in range(10)
    ]
    return [
        trip(pickup, pu_location_id=zone) for pickup in pickups for zone in range(5)
    ]


@pytest.fixture
def feed(spark, tmp_path, warehouse):
    """Provide a function that appends an input file, runs the stream and returns its busy spells."""

    def append_and_run(rows):
        write_part(tmp_path, "raw_trips", rows)
        return stream_zone_busy_spells(spark, str(tmp_path), location=warehouse)

    return append_and_run


def test_micro_batch_writes_one_data_file_per_day_partition(
    feed, warehouse, small_partitions
):
    feed(make_morning_pickups(1, 2))
    feed(make_morning_pickups(2, 3))
    for table in ("zone_slots", "zone_busy_spells"):
        files = Path(warehouse.path(f"live/{table}").removeprefix("file:")).glob(
            "*/*.parquet"
        )
        assert Counter(file.parent.name for file in files) == {
            f"day_of_year={day}": 1 for day in (1, 2, 3)
        }
