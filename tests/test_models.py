"""Test models on held-out December data or against directly computed results."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, isnan, month, when

from meterhouse.plans.models import predictions, segments, tariff
from meterhouse.plans.quality.outliers import score_suspicious_trips
from meterhouse.schemas import PICKUP
from meterhouse.sources.inputs import read_input, read_raw
from tests.compare import records, select, collect_tuples
from tests.samples import trip, write_inputs

CARD_TRIPS = "FROM raw WHERE valid AND payment_type = 1 AND tip_amount IS NOT NULL"


def numbers(rows) -> np.ndarray:
    return np.array(rows, dtype=float).T


def test_duration_model_learns_per_zone_effects_from_short_and_long_trips(
    spark, tmp_path
):
    minutes_by_zone = {99: 10, 999: 240, 87: 30}
    train_rows = [
        trip(seconds=60 * minutes, pu_location_id=zone)
        for zone, minutes in minutes_by_zone.items()
    ] * 500
    test_rows = [
        trip("2022-12-06 12:00", pu_location_id=zone)
        for zone in (*minutes_by_zone, 387, 12345)
    ]
    result = predictions.predict_trip_duration(
        spark, write_inputs(tmp_path, raw_trips=train_rows + test_rows)
    )
    predicted = dict(collect_tuples(result.select("pickup_zone_id", "predicted_min")))
    geometric_mean = np.exp(np.mean(np.log(list(minutes_by_zone.values()))))
    assert predicted == pytest.approx(
        minutes_by_zone | {387: geometric_mean, 12345: geometric_mean}, rel=0.05
    )


def test_december_tip_predictions_have_no_target_leakage(spark, awkward):
    raw_df = read_raw(spark, awkward)
    zones = read_input(spark, awkward, "zones")
    zeroed_tips_df = raw_df.withColumn(
        "tip_amount", when(month(PICKUP) == 12, 0.0).otherwise(col("tip_amount"))
    )
    has_label = col("tip_amount").isNotNull() & ~isnan("tip_amount")
    probabilities = {
        round(row.tip_probability, 6)
        for row in predictions.predict_december_tipping(
            raw_df.filter(has_label), zones
        ).collect()
    }
    assert probabilities <= {
        round(row.tip_probability, 6)
        for row in predictions.predict_december_tipping(zeroed_tips_df, zones).collect()
    }


@pytest.mark.parametrize("earlier_trips", [0, 1, 3])
def test_models_predict_with_little_or_no_training_data(spark, tmp_path, earlier_trips):
    card_payment = {"payment_type": 1, "tip_amount": 1.0}
    rows = [
        trip("2022-12-24", pu_location_id=None, **card_payment),
        *[trip(**card_payment)] * earlier_trips,
    ]
    data_dir = write_inputs(tmp_path, raw_trips=rows)
    assert predictions.predict_trip_duration(spark, data_dir).first().predicted_min > 0
    assert (
        0 < predictions.repair_distances(spark, data_dir).first().estimated_mi <= 1000
    )
    assert 0 < predictions.predict_tipping(spark, data_dir).first().tip_probability < 1


def test_tariff_is_null_when_distance_and_duration_are_collinear(spark, tmp_path):
    rows = [
        trip(seconds=420 * n, miles=0.1 * n, rate_code_id=1.0, fare_amount=n * n)
        for n in range(1, 9)
    ]
    assert collect_tuples(
        tariff.fit_monthly_tariff(spark, write_inputs(tmp_path, raw_trips=rows))
    ) == [(2, 8, *[None] * 4)]


def count_by_zone_and_day(data_dir: str) -> dict[tuple, int]:
    query = "SELECT pickup_zone_id, pickup_date, count(*) FROM trips WHERE pickup_zone_id IS NOT NULL GROUP BY ALL"
    return {(zone, day): count for zone, day, count in select(data_dir, query)}


@pytest.mark.parametrize("kinds", [1, 3, 7])
def test_near_identical_trips_form_distinct_segments_up_to_the_limit(
    spark, tmp_path, kinds
):
    rows = [trip(total=50 + i / 100) for i in range(kinds)] * 3
    result = segments.trip_segments(
        spark, write_inputs(tmp_path, raw_trips=rows)
    ).collect()
    assert len(result) == min(kinds, 5)
    assert sum(row.trips for row in result) == len(rows)


def test_injected_anomalies_rank_first_with_expected_reason(spark, tmp_path):
    rng = np.random.default_rng(3)

    def make_noisy_trip(
        miles=2.0, seconds=600, fare=10.0, total=13.0, file="usual"
    ) -> dict:
        start = datetime(2022, 5, 1, 9) + timedelta(days=int(rng.integers(100)))
        noise = rng.uniform(0.9, 1.1, 3)
        return trip(
            start,
            seconds * noise[0],
            miles * noise[1],
            total * noise[2],
            file,
            fare_amount=fare * noise[2],
        )

    anomalies = [
        make_noisy_trip(
            miles=40.0, seconds=9000, fare=200.0, total=260.0, file="distance_for_route"
        ),
        make_noisy_trip(seconds=80_000, file="duration_for_distance"),
        make_noisy_trip(fare=400.0, total=520.0, file="fare_for_distance"),
        make_noisy_trip(total=900.0, file="total_for_fare"),
    ]
    data_dir = write_inputs(
        tmp_path, raw_trips=[*(make_noisy_trip() for _ in range(300)), *anomalies]
    )
    ranked = sorted(
        records(score_suspicious_trips(spark, data_dir)), key=lambda row: row["place"]
    )
    assert all(row["main_reason"] == row["source_file"] for row in ranked[:4])
