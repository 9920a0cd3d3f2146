"""Jobs that summarize trips and riders over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from spokehouse.functions.times import month_start
from spokehouse.operators import facts, riders, sketches, summaries
from spokehouse.plans.sql_parts import (
    DAY,
    AVG_DURATION,
    MONTH,
    MONTH_TOTALS,
    SUMMARY_MEASURES,
    TRIP_SELECT_LIST,
)
from spokehouse.schemas import TRIP_COLUMNS
from spokehouse.sources import catalog
from spokehouse.sources.datasets import register_table, read_table
from spokehouse.sources.views import publish_monthly_summary
from spokehouse.workspace import create_scratch_database


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a view of duration, trip count and exact distinct riders per month.

    Trips with a null start time are grouped in a final row, so the counts reconcile with the source
    table. Riders are identified by name, without normalization.
    """
    database = create_scratch_database(spark, "summary")
    trips_table = register_table(spark, data_dir, "trips", database)
    return publish_monthly_summary(spark, trips_table, f"{database}.trips_summary")


MONTHLY_SUMMARY_SQL = (
    f"SELECT {MONTH} AS ride_month, {SUMMARY_MEASURES} FROM trips GROUP BY ALL"
)


def summary_after_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the summary view, append the new loads to its base table, and read the view again."""
    database = create_scratch_database(spark, "summary")
    table = f"{database}.trips"
    view = f"{database}.trips_summary"
    catalog.create_table_as(table, read_table(spark, data_dir, "trips"))
    publish_monthly_summary(spark, table, view)
    catalog.insert_into(
        table, read_table(spark, data_dir, "trip_loads").select(*TRIP_COLUMNS)
    )
    return spark.table(view)


SUMMARY_AFTER_LOADS_SQL = f"""
    SELECT {MONTH} AS ride_month, {SUMMARY_MEASURES}
    FROM (SELECT * FROM trips UNION ALL SELECT {TRIP_SELECT_LIST} FROM trip_loads) GROUP BY ALL"""


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per month, newest month first.

    Trips with a null start time sort first, so they are easy to spot.
    """
    return summaries.count_trips_by_month(read_table(spark, data_dir, "trips"))


MONTHLY_COUNTS_SQL = f"""
    SELECT *, CAST(row_number() OVER (ORDER BY month DESC NULLS FIRST) AS INTEGER) AS position
    FROM (SELECT {MONTH} AS month, count(*) AS trip_count FROM trips GROUP BY ALL)"""


def monthly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the monthly fact table from all trips, rounding mean duration to two decimal places.

    The ride count includes all trips, while the mean ignores null durations.
    """
    fact = facts.build_monthly_fact(read_table(spark, data_dir, "trips"))
    return catalog.create_table_as(
        f"{create_scratch_database(spark, 'fact')}.fact_rides", fact
    )


MONTHLY_FACT_SQL = (
    f"SELECT {MONTH_TOTALS}, {AVG_DURATION} AS avg_duration FROM trips GROUP BY ALL"
)


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the monthly summary with yearly and grand totals, broken down by membership type.

    Distinct rider counts are not additive, so they are computed separately at each grain.
    ``all_memberships`` distinguishes a period's total from its row for a null membership type.
    """
    return summaries.build_summary_rollup(read_table(spark, data_dir, "trips"))


SUMMARY_ROLLUP_SQL = f"""
    WITH periods AS (
        SELECT 'month' AS grain, {MONTH} AS period_start, * FROM trips
        UNION ALL SELECT 'year', date_trunc('year', starttime), * FROM trips
        UNION ALL SELECT 'all', NULL, * FROM trips)
    SELECT grain, period_start, false AS all_memberships, membership_type, {SUMMARY_MEASURES}
    FROM periods GROUP BY grain, period_start, membership_type
    UNION ALL
    SELECT grain, period_start, true, NULL, {SUMMARY_MEASURES}
    FROM periods GROUP BY grain, period_start"""


def trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the trips table."""
    return read_table(spark, data_dir, "trips").agg(count("*").alias("row_count"))


TRIP_COUNT_SQL = "SELECT count(*) AS row_count FROM trips"


def latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month with a trip, or null if there is none."""
    max_month = month_start(F.max("starttime")).alias("max_loaded_month")
    return read_table(spark, data_dir, "trips").agg(max_month)


LATEST_MONTH_SQL = f"SELECT max({MONTH}) AS max_loaded_month FROM trips"


def ride_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct combinations of ride type and membership type."""
    return (
        read_table(spark, data_dir, "trips")
        .select("ride_type", "membership_type")
        .distinct()
    )


RIDE_KINDS_SQL = "SELECT DISTINCT ride_type, membership_type FROM trips"


def rider_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count riders by how many trips they have made."""
    query = """
        WITH riders AS (
            SELECT count(*) AS trips_made FROM {trips}
            WHERE user_name IS NOT NULL GROUP BY user_name
        )
        SELECT trips_made, count(*) AS riders FROM riders GROUP BY trips_made"""
    return spark.sql(query, trips=read_table(spark, data_dir, "trips"))


RIDER_FREQUENCY_SQL = """
    SELECT trips_made, count(DISTINCT user_name) AS riders
    FROM (SELECT user_name, count(*) OVER (PARTITION BY user_name) AS trips_made
          FROM trips WHERE user_name IS NOT NULL)
    GROUP BY ALL"""


def rider_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention, grouping riders into cohorts by the month of their first trip.

    Returns one row per cohort and month offset with at least one active rider.
    """
    return riders.compute_cohort_retention(read_table(spark, data_dir, "trips"))


RIDER_COHORTS_SQL = f"""
    WITH rides AS (
        SELECT user_name, {MONTH} AS month,
               min({MONTH}) OVER (PARTITION BY user_name) AS cohort_month
        FROM trips WHERE user_name IS NOT NULL AND starttime IS NOT NULL),
    sizes AS (SELECT cohort_month, count(DISTINCT user_name) AS cohort_size FROM rides GROUP BY ALL)
    SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
           count(DISTINCT user_name) AS active_riders, cohort_size
    FROM rides JOIN sizes USING (cohort_month) GROUP BY ALL"""


def rolling_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active rider counts.

    For each day with a trip, counts cover rolling windows of 1, 7 and 30 calendar days ending on
    that day.
    """
    return riders.count_rolling_active_riders(read_table(spark, data_dir, "trips"))


ROLLING_RIDERS_SQL = f"""
    WITH rides AS (SELECT DISTINCT user_name, {DAY} AS rode FROM trips WHERE starttime IS NOT NULL)
    SELECT day, count(DISTINCT user_name) FILTER (rode = day) AS riders_1d,
           count(DISTINCT user_name) FILTER (rode > day - INTERVAL 7 DAY) AS riders_7d,
           count(DISTINCT user_name) AS riders_30d
    FROM (SELECT DISTINCT rode AS day FROM rides)
    JOIN rides ON rode <= day AND rode > day - INTERVAL 30 DAY
    GROUP BY day"""


def approx_unique_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a compact rider sketch per month and use them to estimate distinct riders per period.

    Unlike exact distinct counts, sketches are mergeable, so yearly and overall estimates need no
    second scan of the trips. Trip counts remain exact.
    """
    monthly_sketches = sketches.build_monthly_rider_sketches(
        read_table(spark, data_dir, "trips")
    )
    stored_sketches = catalog.create_table_as(
        f"{create_scratch_database(spark, 'sketches')}.rider_sketches", monthly_sketches
    )
    return sketches.estimate_riders(stored_sketches)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly median and tail duration percentiles, since outliers distort the mean.

    ``p50``, ``p90`` and ``p99`` are observed durations, not interpolated values.
    """
    return sketches.estimate_duration_quantiles(read_table(spark, data_dir, "trips"))
