"""Reports on riders. A rider is a ``user_name``, compared exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    struct,
    when,
)

from spokehouse.functions.times import date_of, month_start, calendar_months_between
from spokehouse.schemas import TIME


def aggregate_rider_demographics(trips: DataFrame) -> DataFrame:
    """Trips and distinct birth dates per month and gender."""
    return trips.groupBy(month_start("starttime").alias("ride_month"), "gender").agg(
        count("*").alias("number_of_trips"),
        count_distinct("user_birth_date").alias("birth_date_cnt"),
    )


def compute_cohort_retention(trips: DataFrame) -> DataFrame:
    """Of the riders who first rode in a month, how many rode in each month since.

    Both windows see at most one row per calendar month, however often a rider rides.
    """
    active = (
        trips.dropna(subset=["user_name", "starttime"])
        .select("user_name", month_start("starttime").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("user_name"))
        )
    )
    retention = active.groupBy(
        "cohort_month",
        calendar_months_between("cohort_month", "month").alias("months_since"),
    ).agg(count("*").alias("active_riders"))
    # Everyone in a cohort is active in its first month, so no later month has more.
    cohort_size = F.max("active_riders").over(Window.partitionBy("cohort_month"))
    return retention.withColumn("cohort_size", cohort_size)


def count_rolling_active_riders(
    trips: DataFrame, spans: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """For each day with trips, the exact distinct riders in the ``spans`` of days ending on it.

    A day of riding makes a rider count until the span runs out or their next day of riding takes
    over. Those stretches never overlap, so the distinct count is a running sum of stretches begun
    less stretches ended, and no trip is repeated for every day of a span. Both windows see at most
    one row per calendar day.
    """
    rider_days = (
        trips.filter(isnotnull("starttime"))
        .select("user_name", date_of("starttime").alias("day"))
        .distinct()
    )
    next_day = lead("day").over(Window.partitionBy("user_name").orderBy("day"))
    stretches = (
        rider_days.withColumn(
            "pause", least(datediff(next_day, "day"), lit(max(spans)))
        )
        .groupBy("day", "pause")
        .agg(count("user_name").alias("riders"))
    )
    steps = array(*(step for span in spans for step in _span_boundary_deltas(span)))
    by_day = (
        stretches.select(inline(steps))
        .groupBy("day")
        .agg(
            bool_or("begins").alias("has_trips"),
            *(
                F.sum(when(col("span") == n, col("step"))).alias(f"step_{n}")
                for n in spans
            ),
        )
    )
    so_far = Window.orderBy("day")
    counts = (F.sum(f"step_{n}").over(so_far).alias(f"riders_{n}d") for n in spans)
    report = by_day.select(col("day").cast(TIME).alias("day"), "has_trips", *counts)
    return report.filter("has_trips").drop("has_trips")


def _span_boundary_deltas(span: int) -> list[Column]:
    def step(day: Column, change: Column, begins: bool) -> Column:
        fields = {"day": day, "span": lit(span), "step": change, "begins": lit(begins)}
        return struct(*(value.alias(name) for name, value in fields.items()))

    end = date_add("day", least("pause", lit(span)))
    return [step(col("day"), col("riders"), True), step(end, -col("riders"), False)]
