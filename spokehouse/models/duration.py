"""Predict trip duration from the route, bike type and membership type.

Log duration is modelled as a baseline plus a pace effect for the bike and rider, plus a route
effect. Effects are fitted sequentially: each is the mean residual of the preceding terms, shrunk
toward zero for groups with few trips. The model is a set of tables, fitted by aggregation and
applied by joins, so the number of routes is not limited by a single machine.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    when,
)

from spokehouse.models.features import (
    MAX_TRIP_SECONDS,
    normalise_category,
    has_plausible_duration,
    is_round_trip,
)
from spokehouse.workspace import materialize

# Each effect's key columns and the weight of its zero-mean prior, as a pseudocount of trips.
_EFFECTS = {
    "pace": (["_bike", "_membership", "_round_trip"], 5.0),
    "route": (["_one_end", "_other_end"], 0.3),
}


def train_duration_model(trips: DataFrame, path: str) -> None:
    """Fit the model on trips with a plausible duration and save it to a new directory."""
    features = _feature_columns()
    group_stats = materialize(
        trips.filter(has_plausible_duration())
        .withColumns(features)
        .groupBy(*features)
        .agg(count("*").alias("trips"), F.sum(log("duration")).alias("unexplained")),
        "duration-cells",
    )
    group_stats.agg(_smoothed_mean_residual(0.0).alias("baseline")).write.parquet(
        f"{path}/baseline"
    )
    fitted_term = _load_baseline(group_stats, path)
    for name, (keys, prior_weight) in _EFFECTS.items():
        group_stats = group_stats.withColumn(
            "unexplained", col("unexplained") - col("trips") * fitted_term
        )
        effects = group_stats.groupBy(*keys).agg(
            _smoothed_mean_residual(prior_weight).alias(f"_{name}")
        )
        effects.write.parquet(f"{path}/{name}")
        group_stats = _with_effect(group_stats, path, name)
        fitted_term = col(f"_{name}")


def predict_duration(trips: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_duration`` in seconds using a saved model.

    Unseen feature combinations have an effect of zero. A model trained on no trips predicts null.
    """
    scored = trips.withColumns(_feature_columns())
    log_duration = _load_baseline(trips, path)
    for name in _EFFECTS:
        scored = _with_effect(scored, path, name)
        log_duration += coalesce(f"_{name}", lit(0.0))
    max_log_duration = math.log(MAX_TRIP_SECONDS)
    seconds = exp(
        when(log_duration > max_log_duration, max_log_duration).otherwise(log_duration)
    )
    return scored.select(*trips.columns, seconds.alias("predicted_duration"))


def _feature_columns() -> dict[str, Column]:
    # Route length is similar in either direction, so both directions share an effect.
    endpoints = normalise_category("start_station_id"), normalise_category(
        "end_station_id"
    )
    return {
        "_bike": normalise_category("bike_type"),
        "_membership": normalise_category("membership_type"),
        "_round_trip": is_round_trip(),
        "_one_end": least(*endpoints),
        "_other_end": greatest(*endpoints),
    }


def _smoothed_mean_residual(prior_weight: float) -> Column:
    # Round to keep the model reproducible regardless of floating-point summation order.
    return F.round(F.sum("unexplained") / (F.sum("trips") + prior_weight), 6)


def _load_baseline(df: DataFrame, path: str) -> Column:
    baseline_df = df.sparkSession.read.schema("baseline double").parquet(
        f"{path}/baseline"
    )
    return lit(baseline_df.first()["baseline"]).cast("double")


def _with_effect(df: DataFrame, path: str, name: str) -> DataFrame:
    keys, _ = _EFFECTS[name]
    schema = df.select(*keys, lit(0.0).alias(f"_{name}")).schema
    return df.join(
        df.sparkSession.read.schema(schema).parquet(f"{path}/{name}"), keys, "left"
    )
