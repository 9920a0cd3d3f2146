"""Tests for model accuracy on holdout data and for data leakage."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from spokehouse.functions.times import month_start
from spokehouse.plans import predictions
from tests.support import parse_timestamp, to_multiset, column, read_rows, write_tables

NEW_YEAR = parse_timestamp("2024-01-01")
APRIL = parse_timestamp("2024-04-01")


@pytest.fixture(scope="module")
def trips(medium_data):
    return [trip for trip in read_rows(medium_data, "trips") if trip["starttime"]]


def is_valid_duration(duration):
    return duration is not None and 1 <= duration <= 86_400


def test_duration_model_beats_median_baseline_without_target_leakage(
    spark, medium_data, trips, tmp_path
):
    train_trips = [trip for trip in trips if trip["starttime"] < NEW_YEAR]
    holdout_trips = [trip for trip in trips if trip["starttime"] >= NEW_YEAR]
    scored_df = predictions.duration_model(spark, medium_data)
    assert to_multiset(scored_df.drop("predicted_duration")) == to_multiset(
        (trip["trip_id"], trip["starttime"], trip["duration"]) for trip in holdout_trips
    )
    median = np.median(
        [
            trip["duration"]
            for trip in train_trips
            if is_valid_duration(trip["duration"])
        ]
    )
    actual, predicted = np.array(
        [row[2:] for row in scored_df.collect() if is_valid_duration(row[2])]
    ).T
    assert np.abs(actual - predicted).mean() <= 0.55 * np.abs(actual - median).mean()

    redacted_trips = train_trips + [
        trip | {"trip_id": 0, "stoptime": None, "duration": 1} for trip in holdout_trips
    ]
    rescored_df = predictions.duration_model(
        spark, write_tables(tmp_path, {"trips": redacted_trips})
    )
    assert to_multiset(rescored_df.drop("trip_id", "duration")) == to_multiset(
        scored_df.drop("trip_id", "duration")
    )


def test_membership_model_meets_auc_threshold_without_pii_columns(
    spark, medium_data, trips, tmp_path
):
    scored_df = predictions.membership_model(spark, medium_data)
    labelled_pdf = pd.DataFrame(
        scored_df.dropna(subset="is_annual").collect(), columns=scored_df.columns
    )
    positive_ranks = labelled_pdf.annual_probability.rank()[labelled_pdf.is_annual]
    auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(labelled_pdf) - len(positive_ranks)
    )
    assert auc >= 0.75

    null_pii = dict.fromkeys(["trip_id", "user_name", "user_birth_date", "gender"])
    redacted_trips = [
        trip
        | null_pii
        | ({"membership_type": None} if trip["starttime"] >= NEW_YEAR else {})
        for trip in trips
    ]
    rescored_df = predictions.membership_model(
        spark, write_tables(tmp_path, {"trips": redacted_trips})
    )
    assert to_multiset(rescored_df.drop("trip_id", "is_annual")) == to_multiset(
        scored_df.drop("trip_id", "is_annual")
    )


def test_models_score_null_and_unseen_inputs(spark, awkward_data):
    durations = column(
        predictions.duration_model(spark, awkward_data), "predicted_duration"
    )
    probabilities = column(
        predictions.membership_model(spark, awkward_data), "annual_probability"
    )
    forecasts = column(
        predictions.station_demand_forecast(spark, awkward_data), "forecast"
    )
    assert durations and all(0 < value < math.inf for value in durations)
    assert probabilities and all(0 <= value <= 1 for value in probabilities)
    assert forecasts and all(0 <= value < math.inf for value in forecasts)


def test_models_return_defaults_without_training_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"trips": [{"starttime": NEW_YEAR, "duration": 5}]}
    )
    assert column(
        predictions.duration_model(spark, data_dir), "predicted_duration"
    ) == [None]
    assert column(
        predictions.membership_model(spark, data_dir), "annual_probability"
    ) == [0.5]


def test_clusters_explain_about_half_of_the_variance(spark, medium_data, trips):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for trip in trips:
        if trip["start_station_id"] is not None:
            hourly_counts[trip["start_station_id"]][trip["starttime"].hour] += 1
    rows = predictions.station_clusters(spark, medium_data).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (station_id, counts.sum(), counts.argmax())
        for station_id, counts in hourly_counts.items()
        if counts.sum() >= 20
    )
    profiles = np.array(
        [hourly_counts[row.station_id] / row.departures for row in rows]
    )
    labels = np.array([row.cluster for row in rows])
    assert set(labels) == {0, 1, 2, 3}

    def compute_inertia(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert sum(
        compute_inertia(profiles[labels == n]) for n in range(4)
    ) <= 0.55 * compute_inertia(profiles)


def test_identical_profiles_share_a_cluster_with_fewer_profiles_than_clusters(
    spark, tmp_path
):
    trip_counts = {"a": 20, "b": 40, "too small": 19}
    station_ids = Counter(trip_counts).elements()
    trips = [
        {"start_station_id": station_id, "starttime": NEW_YEAR}
        for station_id in station_ids
    ]
    clustered_df = predictions.station_clusters(
        spark, write_tables(tmp_path, {"trips": trips})
    )
    assert to_multiset(clustered_df) == to_multiset([("a", 20, 0, 0), ("b", 40, 0, 0)])


@pytest.mark.parametrize("stations", [2, 3])
def test_distinct_profiles_are_separated_with_fewer_profiles_than_clusters(
    spark, tmp_path, stations
):
    trips = [
        {"start_station_id": str(n), "starttime": NEW_YEAR + timedelta(hours=n)}
        for n in range(stations)
    ]
    clustered_df = predictions.station_clusters(
        spark, write_tables(tmp_path, {"trips": trips * 20})
    )
    assert sorted(column(clustered_df, "cluster")) == list(range(stations))


def test_forecast_beats_historical_mean_without_lookahead(
    spark, medium_data, trips, tmp_path
):
    trips_with_station = [
        trip for trip in trips if trip["start_station_id"] is not None
    ]
    train_trips = [trip for trip in trips_with_station if trip["starttime"] < APRIL]
    departures = Counter(trip["start_station_id"] for trip in train_trips)
    actual = Counter(
        (trip["start_station_id"], trip["starttime"].date())
        for trip in trips_with_station
    )
    forecast_days = [APRIL + timedelta(n) for n in range(30)]

    rows = sorted(predictions.station_demand_forecast(spark, medium_data).collect())
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (station, day, actual[station, day.date()])
        for station in departures
        for day in forecast_days
    )
    num_train_days = (
        APRIL.date() - min(trip["starttime"] for trip in train_trips).date()
    ).days
    baseline_sse = sum(
        (row.actual - departures[row.station_id] / num_train_days) ** 2 for row in rows
    )
    assert sum((row.actual - row.forecast) ** 2 for row in rows) <= 0.9 * baseline_sse

    rescored_df = predictions.station_demand_forecast(
        spark, write_tables(tmp_path, {"trips": train_trips})
    )
    assert [row.forecast for row in sorted(rescored_df.collect())] == pytest.approx(
        [row.forecast for row in rows]
    )


def test_injected_anomalies_are_flagged_with_few_false_positives(
    spark, trips, tmp_path
):
    def scale_duration(trip, factor):
        seconds = round(trip["duration"] * factor)
        return trip | {
            "duration": seconds,
            "stoptime": trip["starttime"] + timedelta(0, seconds),
        }

    holdout_trips = [
        t
        for t in trips
        if t["starttime"] >= NEW_YEAR and is_valid_duration(t["duration"])
    ]
    loads = [
        scale_duration(trip, factor) | {"load_no": load_no, "loaded_at": APRIL}
        for load_no, factor in enumerate([1, 10, 0.1, -1])
        for trip in holdout_trips
    ]
    train_trips = [trip for trip in trips if trip["starttime"] < NEW_YEAR]
    data_dir = write_tables(tmp_path, {"trips": train_trips, "trip_loads": loads})
    rows = predictions.trip_anomalies(spark, data_dir).collect()
    assert len(rows) == len(loads)
    reason_counts = Counter((row.load_no, row.reasons) for row in rows)
    assert reason_counts[0, ""] >= 0.99 * len(holdout_trips)
    assert reason_counts[1, "too_slow"] >= 0.97 * len(holdout_trips)
    assert reason_counts[2, "too_fast"] >= 0.97 * len(holdout_trips)
    assert reason_counts[3, "impossible_duration"] == len(holdout_trips)


def test_screened_fact_matches_aggregated_anomaly_flags(spark, awkward_data):
    flagged_df = predictions.trip_anomalies(spark, awkward_data)
    expected_df = flagged_df.groupBy(month_start("starttime"), "is_anomaly").agg(
        count("*"), F.sum("duration")
    )
    fact_df = predictions.screened_fact(spark, awkward_data)
    measures = ("number_of_rides", "total_duration")
    assert to_multiset(fact_df.select("month", "is_anomaly", *measures)) == to_multiset(
        expected_df
    )
    assert flagged_df.count() == len(read_rows(awkward_data, "trip_loads"))


def test_anomaly_rules_flag_trips_without_training_rows(spark, tmp_path):
    loads = [
        {"load_no": 1, "loaded_at": APRIL, "duration": seconds}
        for seconds in (0, 60, None)
    ]
    data_dir = write_tables(tmp_path, {"trips": [], "trip_loads": loads})
    flagged_df = predictions.trip_anomalies(spark, data_dir).select(
        "duration", "is_anomaly"
    )
    assert to_multiset(flagged_df) == to_multiset(
        [(0, True), (60, False), (None, False)]
    )
