"""Detect trip duration outliers that would distort the monthly fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, log, percentile_approx, size

from spokehouse.functions.columns import matching_condition_names
from spokehouse.models.duration import predict_duration, train_duration_model
from spokehouse.models.features import has_plausible_duration
from spokehouse.operators.quality import has_duration_mismatch

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Always tolerate about 5% deviation, even if the training data has almost no variance.
_MIN_STDDEV = 0.05


def train_anomaly_model(trips: DataFrame, path: str) -> None:
    """Train a duration model and save it with its residual statistics to a new directory.

    The standard deviation is estimated from the IQR, so it is robust to training outliers.
    """
    train_duration_model(trips, f"{path}/duration")
    scored = predict_duration(
        trips.filter(has_plausible_duration()), f"{path}/duration"
    )
    q1, median, q3 = (col("quartiles")[n] for n in range(3))
    robust_stddev = greatest((q3 - q1) / _IQR_PER_STDDEV, lit(_MIN_STDDEV))
    quartiles = percentile_approx(_log_ratio(), [0.25, 0.5, 0.75]).alias("quartiles")
    stats = scored.agg(quartiles).select(
        median.alias("middle"), robust_stddev.alias("spread")
    )
    stats.write.parquet(f"{path}/usual")


def flag_anomalies(trips: DataFrame, path: str, threshold: float = 6.0) -> DataFrame:
    """Add ``predicted_duration``, ``anomaly_score``, ``reasons`` and ``is_anomaly``.

    The score is a robust z-score of the log residual, positive for trips slower than predicted.
    It is null unless the duration is positive. ``trips`` may be a streaming DataFrame.
    """
    stats = trips.sparkSession.read.parquet(f"{path}/usual").first()
    score = col("anomaly_score")
    reasons = {
        "impossible_duration": ~has_plausible_duration(),
        "too_slow": score > threshold,
        "too_fast": score < -threshold,
        "times_disagree": has_duration_mismatch(),
    }
    return (
        predict_duration(trips, f"{path}/duration")
        .withColumn("anomaly_score", (_log_ratio() - lit(stats.middle)) / stats.spread)
        .withColumn("reasons", matching_condition_names(reasons))
        .withColumn("is_anomaly", size("reasons") > 0)
    )


def _log_ratio() -> Column:
    return log(col("duration") / col("predicted_duration"))
