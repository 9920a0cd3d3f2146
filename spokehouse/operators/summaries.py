"""Summaries of trips by period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    row_number,
)

from spokehouse.functions.objects import build_object
from spokehouse.functions.times import month_start, year_start

# The summary expressions are SQL strings because a catalog view definition also uses them.
_RIDE_MONTH = (
    "CAST(trunc(CAST(starttime AS DATE), 'month') AS TIMESTAMP_NTZ) AS ride_month"
)
_MEASURES = (
    "sum(duration) AS total_duration",
    "count(*) AS number_of_trips",
    "count(DISTINCT user_name) AS unique_user_cnt",
)


def monthly_summary(trips: DataFrame) -> DataFrame:
    """Return total duration, trip count and exact distinct rider count per month, unordered."""
    return trips.groupBy(expr(_RIDE_MONTH)).agg(*map(expr, _MEASURES))


def build_monthly_summary_query(trips_table: str) -> str:
    """Build the monthly summary SQL for ``trips_table``, ordered by month ascending, nulls last."""
    return f"""
        SELECT {_RIDE_MONTH}, {", ".join(_MEASURES)} FROM {trips_table}
        GROUP BY ALL ORDER BY ride_month NULLS LAST"""


def count_trips_by_month(trips: DataFrame) -> DataFrame:
    """Count trips per month and number the rows by month descending, nulls first."""
    monthly_counts = trips.groupBy(month_start("starttime").alias("month")).agg(
        count("*").alias("trip_count")
    )
    # The unpartitioned window only processes one row per month.
    month_desc = col("month").desc_nulls_first()
    position = row_number().over(Window.orderBy(month_desc))
    return monthly_counts.withColumn("position", position).orderBy(month_desc)


def build_summary_rollup(trips: DataFrame) -> DataFrame:
    """Roll up the summary by month, year and overall, both per membership type and in total.

    Trips are pre-aggregated to one row per month, membership type and rider, then repartitioned by
    rider. All six grouping levels can then count distinct riders without another large shuffle.
    """
    rider_totals = trips.groupBy(
        month_start("starttime").alias("month"), "membership_type", "user_name"
    ).agg(F.sum("duration").alias("duration"), count("*").alias("trips"))
    periods = {"month": col("month"), "year": year_start("month"), "all": lit(None)}
    grouping_levels = [
        {
            "grain": lit(grain),
            "period_start": period_start,
            "all_memberships": lit(is_total),
            "membership_type": lit(None) if is_total else "membership_type",
        }
        for grain, period_start in periods.items()
        for is_total in (False, True)
    ]
    return (
        rider_totals.repartition("user_name")
        .select(
            inline(array(*map(build_object, grouping_levels))),
            "user_name",
            "duration",
            "trips",
        )
        .groupBy("grain", "period_start", "all_memberships", "membership_type")
        .agg(
            F.sum("duration").alias("total_duration"),
            F.sum("trips").alias("number_of_trips"),
            count_distinct("user_name").alias("unique_user_cnt"),
        )
    )
