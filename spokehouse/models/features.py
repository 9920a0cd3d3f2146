"""Trip features shared across models."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, lower, trim

MAX_TRIP_SECONDS = 86_400


def normalise_category(name: str) -> Column:
    """Trim and lowercase a categorical column, replacing null with an empty string."""
    return lower(trim(coalesce(name, lit(""))))


def is_round_trip() -> Column:
    """Return true if the start and end stations are equal and non-null."""
    return coalesce(col("start_station_id") == col("end_station_id"), lit(False))


def has_plausible_duration() -> Column:
    """Return true if the duration is between one second and one day."""
    return col("duration").between(1, MAX_TRIP_SECONDS)
