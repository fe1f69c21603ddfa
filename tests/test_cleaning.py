"""Test validation rules, rounding and wall-clock time against exact Python arithmetic."""

import math
import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from meterhouse import Limits
from meterhouse.functions import clock
from meterhouse.functions.exact import (
    from_hundredths,
    rounded_hundredths,
    rounded_ratio,
    to_hundredths,
)
from meterhouse.plans.reports.questions import compute_summary_metrics
from meterhouse.schemas import RAW_COLUMNS
from meterhouse.session import local_frame, session_settings
from meterhouse.sources.inputs import read_raw
from meterhouse.trips.cleaning import KM_PER_MILE, measured_trips, trusted_trips
from meterhouse.trips.validity import trip_rules, valid_rows
from tests.compare import collect_tuples
from tests.samples import boundary_trips, trip, write_inputs


@pytest.fixture
def raw_of(spark, tmp_path_factory):
    return lambda rows: read_raw(
        spark, write_inputs(tmp_path_factory.mktemp("rows"), raw_trips=rows)
    )


def round_two_places(value: Decimal) -> Decimal:
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def with_adjacent_floats(values) -> list[float]:
    return [
        math.nextafter(value, towards)
        for value in values
        for towards in (-math.inf, value, math.inf)
    ]


def assert_rounded_as_printed(spark, values: list[float]) -> None:
    rounded = from_hundredths(rounded_hundredths(col("value")))
    df = local_frame(spark, {"value": "double"}, [(value,) for value in values])
    expected = [round_two_places(Decimal(repr(value))) for value in values]
    assert collect_tuples(df.select(rounded, to_hundredths(rounded))) == [
        (value, value * 100) for value in expected
    ]


def test_each_boundary_record_fails_the_expected_rule(raw_of):
    rows, first_failures = zip(*boundary_trips())
    raw_df = raw_of(rows)
    assert collect_tuples(raw_df.select(trip_rules().first_failure())) == [
        (rule_no,) for rule_no in first_failures
    ]
    assert valid_rows(raw_df).count() == first_failures.count(0)
    assert valid_rows(raw_df).columns == list(RAW_COLUMNS)


@pytest.mark.parametrize("clean", [measured_trips, trusted_trips])
def test_boundary_record_metrics_match_hand_calculated_values(raw_of, clean):
    (metrics,) = collect_tuples(
        compute_summary_metrics(clean(raw_of(row for row, _ in boundary_trips())))
    )
    assert " ".join(map(str, metrics)) == (
        "10 4 3 2 2022-06-13 2022-01-01 102.5510 315.3449 0.00 1.0025 2.5000 4.5000 1000.00"
    )


def test_half_cents_and_adjacent_doubles_match_decimal_rounding(spark):
    rng = random.Random(3)
    large_cents = [
        rng.randrange(-(10**digits), 10**digits)
        for digits in range(4, 11)
        for _ in range(500)
    ]
    cents = [*range(-2000, 2000), *large_cents]
    assert_rounded_as_printed(
        spark,
        with_adjacent_floats(
            (2 * cent + half) / 200 for cent in cents for half in (0, 1)
        ),
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(-99_999_999, 99_999_999), min_size=50, max_size=200))
def test_arbitrary_doubles_match_decimal_rounding(spark, values):
    assert_rounded_as_printed(spark, values)


def test_distance_km_is_computed_from_unrounded_miles(raw_of):
    miles = with_adjacent_floats(
        [0.004, 39.0625, *((i + 0.5) / 160.9344 for i in range(0, 100_000, 97))]
    )
    result = trusted_trips(
        raw_of(trip(seconds=80_000, miles=value) for value in miles)
    ).select("distance_km")
    assert collect_tuples(result) == [
        (round_two_places(Decimal(repr(value)) * KM_PER_MILE),) for value in miles
    ]


def test_mean_avoids_double_rounding(spark):
    # 1.0000497... would become 1.000050 and then 1.0001 if it were rounded in two steps.
    means = [
        rounded_ratio(lit(Decimal(total)), lit(201), 4, 12)
        for total in ("201.01", "-201.02")
    ]
    assert collect_tuples(spark.range(1).select(*means)) == [
        (Decimal("1.0000"), Decimal("-1.0001"))
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "name, value",
    [("extra", -99_999_999.995), ("mta_tax", math.inf), ("payment_type", 32_768)],
)
def test_overflow_raises_regardless_of_ansi_mode(spark, raw_of, ansi, name, value):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        PySparkException, match=name
    ):
        trusted_trips(raw_of([trip(**{name: value})])).collect()


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Australia/Lord_Howe"])
def test_wall_clock_arithmetic_ignores_session_time_zone(spark, raw_of, zone):
    edge_case_timestamps = [
        "2022-03-13 02:45",
        "2022-11-06 01:30:00.5",
        "1969-12-31 23:59:59.999999",
        "9999-01-01",
    ]
    times = [datetime.fromisoformat(text) for text in edge_case_timestamps]
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        raw_df = raw_of(trip(time) for time in times)
        pickup = raw_df.tpep_pickup_datetime
        hour_start = clock.from_epoch_micros(clock.time_bucket_micros(pickup, 60))
        result = collect_tuples(
            raw_df.select(
                clock.epoch_micros(pickup), clock.hour_of_day(pickup), hour_start
            )
        )
    since_epoch = [
        (time - datetime(1970, 1, 1)) // timedelta(microseconds=1) for time in times
    ]
    hours = [
        (time.hour, time.replace(minute=0, second=0, microsecond=0)) for time in times
    ]
    assert result == [(micros, *hour) for micros, hour in zip(since_epoch, hours)]


def test_custom_limits_are_inclusive(raw_of):
    limits = Limits(
        year=2021, max_miles=7.7, min_seconds=0.5, max_seconds=400, max_mph=70
    )
    day = "2021-05-05"
    boundary_rows = [trip(day, 396, 7.7), trip(day, 0.5, 0.001), trip(day, 400, 1.0)]
    out_of_range_rows = [
        trip(day, 395.999999, 7.7),
        trip(day, 400.000001),
        trip(day, 400, 7.71),
        trip(seconds=400),
    ]
    assert valid_rows(raw_of(boundary_rows), limits).count() == 3
    assert valid_rows(raw_of(out_of_range_rows), limits).isEmpty()
    with pytest.raises(ValueError, match="No trip"):
        Limits(min_seconds=10, max_seconds=5)
