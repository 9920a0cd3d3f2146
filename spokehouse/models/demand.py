"""Forecast daily departures per station from historical trips.

Most stations have too few trips to model individually. Instead, the forecast takes the network's
recent daily average, adjusts it for yearly and weekly seasonality, and allocates it to stations.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    lit,
    sequence,
    weekday,
    when,
    zeroifnull,
)

from spokehouse.functions.times import date_of
from spokehouse.schemas import TIME
from spokehouse.workspace import materialize

# These periods are whole weeks, so every day of the week is equally represented.
_RECENT_DAYS = 28
_YEAR_LAG_DAYS = 364
_SHARE_HALF_LIFE_DAYS = 182

# Pseudocount added to the numerator and denominator to shrink ratios toward 1 when data is sparse.
_PRIOR_DEPARTURES = 200


def forecast_departures(
    trips: DataFrame, start_date: date, horizon_days: int = 30
) -> DataFrame:
    """Return ``forecast`` and ``actual`` departures per known station and day in the horizon.

    The forecast uses only trips before ``start_date``.
    """
    daily_departures = materialize(
        trips.dropna(subset=["starttime", "start_station_id"])
        .groupBy(
            col("start_station_id").alias("station_id"),
            date_of("starttime").alias("day"),
        )
        .agg(F.count("*").alias("actual")),
        "daily-departures",
    )
    history = daily_departures.filter(col("day") < start_date).withColumn(
        "age", datediff(lit(start_date), "day")
    )
    weight = F.sum(
        col("actual") * F.pow(0.5, col("age") / _SHARE_HALF_LIFE_DAYS)
    ).alias("weight")
    weekday_rates = _departures_per_weight(history, weight)
    forecast_dates = sequence(
        lit(start_date), lit(start_date + timedelta(horizon_days - 1))
    )
    return (
        history.groupBy("station_id")
        .agg(weight)
        .withColumn("day", explode(forecast_dates))
        .join(
            daily_departures.filter(col("day") >= start_date),
            ["station_id", "day"],
            "left",
        )
        .select(
            "station_id",
            col("day").cast(TIME).alias("day"),
            zeroifnull("actual").alias("actual"),
            (col("weight") * lit(weekday_rates)[weekday("day")]).alias("forecast"),
        )
    )


def _departures_per_weight(history: DataFrame, weight: Column) -> list[float]:
    """Return the network's expected departures per unit of station weight, Monday to Sunday."""

    def sum_departures(
        min_age: int, max_age: int, condition: Column | bool = True
    ) -> Column:
        is_included = col("age").between(min_age, max_age) & condition
        return zeroifnull(F.sum(when(is_included, col("actual"))))

    totals = history.agg(
        weight,
        F.max("age").alias("days"),
        sum_departures(1, _RECENT_DAYS).alias("recent"),
        sum_departures(_YEAR_LAG_DAYS + 1, _YEAR_LAG_DAYS + _RECENT_DAYS).alias(
            "before_last_year"
        ),
        sum_departures(_YEAR_LAG_DAYS - _RECENT_DAYS + 1, _YEAR_LAG_DAYS).alias(
            "after_last_year"
        ),
        array(
            *(sum_departures(1, _YEAR_LAG_DAYS, weekday("day") == n) for n in range(7))
        ).alias("weekdays"),
    ).first()
    if not totals.weight:
        return [0.0] * 7
    level = totals.recent / min(totals.days, _RECENT_DAYS)
    if totals.days >= _YEAR_LAG_DAYS + _RECENT_DAYS:
        level *= _smoothed_ratio(totals.after_last_year, totals.before_last_year)
    weekday_mean = sum(totals.weekdays) / 7
    return [
        level * _smoothed_ratio(count, weekday_mean) / totals.weight
        for count in totals.weekdays
    ]


def _smoothed_ratio(departures: float, baseline: float) -> float:
    return (departures + _PRIOR_DEPARTURES) / (baseline + _PRIOR_DEPARTURES)
