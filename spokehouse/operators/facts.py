"""Monthly fact table of ride count, total duration and average duration.

Averages are not additive, so facts are stored as totals that can be added or subtracted
incrementally, and the average is derived last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from spokehouse.functions.conversions import exact_mean
from spokehouse.functions.times import month_start
from spokehouse.schemas import NUMBER, TIME, columns

# timed_rides counts the rides with a non-null duration.
TOTALS_SCHEMA = columns(
    month=TIME, number_of_rides=NUMBER, total_duration=NUMBER, timed_rides=NUMBER
)
FACT_COLUMNS = ("month", "number_of_rides", "total_duration", "avg_duration")


def ride_month() -> Column:
    """Return the ``month`` in which a trip started."""
    return month_start("starttime").alias("month")


def ride_total_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute totals from trips."""
    return [
        count("*").alias("number_of_rides"),
        F.sum("duration").alias("total_duration"),
        count("duration").alias("timed_rides"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up totals. ``total_duration`` is null if no timed rides remain."""
    return [
        F.sum("number_of_rides").alias("number_of_rides"),
        when(F.sum("timed_rides") > 0, F.sum("total_duration")).alias("total_duration"),
        F.sum("timed_rides").alias("timed_rides"),
    ]


def negate_totals(totals: DataFrame) -> DataFrame:
    """Negate each measure so that the result retracts ``totals`` in a rollup."""
    return totals.select(
        "month", *((-col(name)).alias(name) for name in TOTALS_SCHEMA.names[1:])
    )


def avg_duration_expr() -> Column:
    """Compute ``avg_duration`` from a row of totals, to two decimal places."""
    return exact_mean("total_duration", "timed_rides").alias("avg_duration")


def integer_avg_duration_expr() -> Column:
    """Round the average to two decimals, then to an integer: 10.495 becomes 10.50, then 11."""
    return F.round(avg_duration_expr()).cast(NUMBER).alias("avg_duration")


def aggregate_monthly_totals(trips: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate trips into totals by month and ``extra_keys``."""
    return trips.groupBy(*extra_keys, ride_month()).agg(*ride_total_aggregates())


def totals_to_fact(totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Derive ``avg_duration`` from totals and select the fact columns plus ``extra_columns``."""
    totals_with_avg = totals.withColumn("avg_duration", avg_duration_expr())
    return totals_with_avg.select(*FACT_COLUMNS, *extra_columns)


def build_monthly_fact(trips: DataFrame) -> DataFrame:
    """Build the monthly fact table from the full set of trips."""
    return totals_to_fact(aggregate_monthly_totals(trips))
