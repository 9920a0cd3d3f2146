"""Tests that compare sketch-based estimates with exact results."""

from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql.functions import concat, expr, lit

from spokehouse.operators import sketches
from spokehouse.plans.reports import approx_duration_quantiles, approx_unique_riders
from spokehouse.plans.signups import approx_frequent_domains
from tests.support import column, read_rows


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_start_month(trip):
    return trip["starttime"] and datetime(
        trip["starttime"].year, trip["starttime"].month, 1
    )


def test_approx_unique_riders_is_within_five_percent_in_every_period(spark, data_dir):
    users_by_period = defaultdict(list)
    for trip in read_rows(data_dir, "trips"):
        if month := get_start_month(trip):
            for period in (
                ("month", month),
                ("year", month.replace(month=1)),
                ("all", None),
            ):
                users_by_period[period].append(trip["user_name"])
    rows = approx_unique_riders(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(users_by_period.keys())
    for row in rows:
        exact_users = len(set(users_by_period[row[:2]]) - {None})
        assert row.number_of_trips == len(users_by_period[row[:2]])
        assert abs(row.approx_users - exact_users) <= 0.05 * exact_users


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    durations_by_month = defaultdict(list)
    for trip in read_rows(data_dir, "trips"):
        if trip["duration"] is not None:
            durations_by_month[get_start_month(trip)].append(trip["duration"])
    rows = approx_duration_quantiles(spark, data_dir).collect()
    assert Counter(row.ride_month for row in rows) == Counter(durations_by_month.keys())
    for month, count, *estimates in rows:
        durations = durations_by_month[month]
        assert count == len(durations)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in durations
            assert (
                sum(value < estimate for value in durations)
                <= (quantile + 0.002) * count
            )
            assert (
                sum(value <= estimate for value in durations)
                >= (quantile - 0.002) * count
            )


def assert_finds_frequent_domains(estimates_df, emails):
    exact_counts = Counter(
        email.partition("@")[2] for email in emails if "@" in (email or "")
    )
    total = exact_counts.total()
    estimates = dict(estimates_df.collect())
    assert {
        domain for domain, count in exact_counts.items() if count >= 0.01 * total
    } <= estimates.keys()
    for domain, estimate in estimates.items():
        assert exact_counts[domain] >= 0.005 * total
        assert abs(estimate - exact_counts[domain]) <= 0.001 * total


def test_finds_frequent_domains(spark, data_dir):
    emails = [contact["email"] for contact in read_rows(data_dir, "contacts")]
    assert_finds_frequent_domains(approx_frequent_domains(spark, data_dir), emails)


def test_finds_frequent_domains_when_cardinality_exceeds_sketch_capacity(spark):
    domain = expr(
        """CASE WHEN id % 100 = 0 THEN 'one-percent' WHEN id % 250 = 1 THEN 'too-rare'
                WHEN id % 3 = 0 THEN '' ELSE string(id) END"""
    )
    contacts_df = spark.range(0, 200_000, numPartitions=8).select(
        concat(lit("a@"), domain).alias("email")
    )
    assert_finds_frequent_domains(
        sketches.estimate_frequent_domains(contacts_df), column(contacts_df, "email")
    )
