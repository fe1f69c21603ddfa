"""Test behavior that unordered row comparisons against SQL miss: IDs, timestamps, sort order and parameters."""

from datetime import UTC, datetime, timedelta

import pytest

from meterhouse.plans.reports.days import daily_series, day_activity
from meterhouse.plans.reports.distance import distance_profile
from meterhouse.plans.reports.volume import volume_summary
from meterhouse.plans.steps.columns import stamp_audit_time
from meterhouse.plans.steps.figures import sort_by_day
from tests.compare import select, collect_tuples


@pytest.mark.parametrize(
    "job, column",
    [
        (stamp_audit_time, "ingested_at"),
        (volume_summary, "computed_at"),
        (day_activity, "computed_at"),
        (distance_profile, "computed_at"),
    ],
)
def test_all_rows_share_the_run_timestamp(spark, awkward, job, column):
    start_time = datetime.now(UTC) - timedelta(seconds=1)
    ((timestamp,),) = set(collect_tuples(job(spark, awkward).select(column)))
    assert start_time <= timestamp <= datetime.now(UTC)


@pytest.mark.parametrize("job", [sort_by_day, daily_series])
def test_output_is_sorted_by_pickup_date(spark, city, small_partitions, job):
    dates = collect_tuples(job(spark, city).select("pickup_date"))
    assert dates == sorted(dates) and len(dates) > 300
