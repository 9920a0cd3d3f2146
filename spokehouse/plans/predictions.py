"""Jobs that train a model on historical trips and score later ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from spokehouse.functions.times import TimestampLike, timestamp_ntz_literal
from spokehouse.models import anomalies, clusters, demand, duration, membership
from spokehouse.operators import facts
from spokehouse.sources.datasets import read_table
from spokehouse.streaming.job import ParquetAppendJob
from spokehouse.streaming.replay import LoadReplay
from spokehouse.workspace import new_scratch_path


def duration_model(
    spark: SparkSession, data_dir: str, cutoff: TimestampLike = "2024-01-01"
) -> DataFrame:
    """Train and save a trip duration model, and score the trips at or after the cutoff.

    Training uses only trips before the cutoff. Later trips are scored even if their duration is
    null, so the predictions can be used to impute missing values.
    """
    train_df, test_df = _split_by_cutoff(read_table(spark, data_dir, "trips"), cutoff)
    model_path = new_scratch_path(spark, "duration-model")
    duration.train_duration_model(train_df, model_path)
    scored = duration.predict_duration(test_df, model_path)
    return scored.select("trip_id", "starttime", "duration", "predicted_duration")


def membership_model(
    spark: SparkSession, data_dir: str, cutoff: TimestampLike = "2024-01-01"
) -> DataFrame:
    """Train and save an annual membership classifier, and score the trips at or after the cutoff.

    The features exclude name, birth date and gender, so the model can run on masked trips.
    """
    train_df, test_df = _split_by_cutoff(read_table(spark, data_dir, "trips"), cutoff)
    model_path = new_scratch_path(spark, "membership-model")
    membership.train_membership_model(train_df, model_path)
    scored = membership.predict_membership(test_df, model_path)
    return scored.select(
        "trip_id", "starttime", membership.is_annual(), "annual_probability"
    )


def station_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by their hourly departure profiles.

    Profiles are normalized to each hour's share of departures, so volume has no effect. Stations
    with fewer than 20 departures are too sparse to show a pattern and are excluded.
    """
    return clusters.cluster_stations(
        clusters.build_hourly_profiles(read_table(spark, data_dir, "trips"))
    )


def station_demand_forecast(
    spark: SparkSession, data_dir: str, first_day: str = "2024-04-01"
) -> DataFrame:
    """Forecast daily departures per station over a 30-day horizon, alongside the actuals.

    Training uses only trips before ``first_day``. Every station in the training data gets a
    forecast for all 30 days.
    """
    trips = read_table(spark, data_dir, "trips")
    return demand.forecast_departures(trips, date.fromisoformat(first_day))


def trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an anomaly model, then score each incoming load and flag anomalous trips.

    Returns one row per incoming trip. ``reasons`` lists why it is flagged: its duration is
    impossible, an outlier for its route, or inconsistent with its timestamps.
    """
    model_path = new_scratch_path(spark, "anomaly-model")
    anomalies.train_anomaly_model(read_table(spark, data_dir, "trips"), model_path)
    replay = LoadReplay(read_table(spark, data_dir, "trip_loads"))
    scored = anomalies.flag_anomalies(replay.table.stream(), model_path).select(
        "load_no",
        "trip_id",
        "starttime",
        "start_station_id",
        "end_station_id",
        "duration",
        "predicted_duration",
        "anomaly_score",
        "is_anomaly",
        array_join("reasons", ",").alias("reasons"),
    )
    job = ParquetAppendJob(scored, new_scratch_path(spark, "anomalies"))
    replay.feed(job)
    return job.read()


def screened_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the new loads' monthly fact by anomaly flag, to show how anomalies distort it."""
    model_path = new_scratch_path(spark, "anomaly-model")
    anomalies.train_anomaly_model(read_table(spark, data_dir, "trips"), model_path)
    scored = anomalies.flag_anomalies(
        read_table(spark, data_dir, "trip_loads"), model_path
    )
    totals = scored.groupBy(facts.ride_month(), "is_anomaly").agg(
        *facts.ride_total_aggregates()
    )
    return facts.totals_to_fact(totals, "is_anomaly")


def _split_by_cutoff(
    trips: DataFrame, cutoff: TimestampLike
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("starttime") < timestamp_ntz_literal(cutoff)
    return trips.filter(is_before_cutoff), trips.filter(~is_before_cutoff)
