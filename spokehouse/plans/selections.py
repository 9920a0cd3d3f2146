"""Jobs that filter, project or sort a single table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_first,
    desc_nulls_last,
    lit,
    localtimestamp,
)

from spokehouse.functions.conversions import (
    exact_mean,
    parse_date_or_timestamp,
    parse_whole_number,
)
from spokehouse.functions.predicates import (
    in_date_range,
    in_month,
    in_time_range,
    equals_number,
)
from spokehouse.functions.times import (
    TimestampLike,
    day_start,
    month_start,
    seconds_between,
    timestamp_ntz_literal,
)
from spokehouse.plans.sql_parts import (
    DAY,
    IN_STATION_DATE_RANGE,
    IS_STATION_448,
    MONTH,
    parse_integer_sql,
)
from spokehouse.sources.datasets import read_table


def station_trips(
    spark: SparkSession,
    data_dir: str,
    station: str = "448",
    first_day: TimestampLike = "2020-10-16",
    last_day: TimestampLike = "2020-10-18",
) -> DataFrame:
    """Select the trips from one station in an inclusive date range, comparing ids numerically.

    Docks report the same station as '448', '448.0', '0448' or ' 448', so string equality would miss
    trips. Non-numeric ids never match.
    """
    trips = trips_in_days(spark, data_dir, first_day, last_day)
    return trips.filter(equals_number("start_station_id", station))


STATION_TRIPS_SQL = (
    f"SELECT * FROM trips WHERE {IN_STATION_DATE_RANGE} AND {IS_STATION_448}"
)


def trips_from_station(
    spark: SparkSession, data_dir: str, station: str = "448"
) -> DataFrame:
    """Select all trips whose start station id, a string, is numerically equal to ``station``."""
    return read_table(spark, data_dir, "trips").filter(
        equals_number("start_station_id", station)
    )


TRIPS_FROM_STATION_SQL = f"SELECT * FROM trips WHERE {IS_STATION_448}"


def trips_in_days(
    spark: SparkSession,
    data_dir: str,
    first_day: TimestampLike = "2020-10-16",
    last_day: TimestampLike = "2020-10-18",
) -> DataFrame:
    """Select the trips that start within a date range, including all of the last day."""
    return read_table(spark, data_dir, "trips").filter(
        in_date_range("starttime", first_day, last_day)
    )


TRIPS_IN_DAYS_SQL = f"SELECT * FROM trips WHERE {IN_STATION_DATE_RANGE}"


def trips_in_range(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = "2024-02-01",
    end: TimestampLike = "2024-02-04",
) -> DataFrame:
    """Select the trips that start between ``start`` (inclusive) and ``end`` (exclusive)."""
    return read_table(spark, data_dir, "trips").filter(
        in_time_range("starttime", start, end)
    )


TRIPS_IN_RANGE_SQL = """
    SELECT * FROM trips WHERE starttime >= '2024-02-01' AND starttime < '2024-02-04'"""


def trips_in_month(
    spark: SparkSession, data_dir: str, month: TimestampLike = "2024-01-01T00:00:00Z"
) -> DataFrame:
    """Select the trips that start in the given calendar month."""
    return read_table(spark, data_dir, "trips").filter(in_month("starttime", month))


TRIPS_IN_MONTH_SQL = (
    "SELECT * FROM trips WHERE year(starttime) = 2024 AND month(starttime) = 1"
)


def trip_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's route, reported duration and elapsed seconds between its timestamps."""
    return read_table(spark, data_dir, "trips").select(
        "trip_id",
        col("start_station_id").alias("from_station"),
        col("end_station_id").alias("to_station"),
        col("duration").alias("reported_seconds"),
        seconds_between("starttime", "stoptime").alias("elapsed_seconds"),
    )


TRIP_ROUTES_SQL = """
    SELECT trip_id, start_station_id AS from_station, end_station_id AS to_station,
           duration AS reported_seconds,
           CAST((epoch_us(stoptime) - epoch_us(starttime)) * 0.000001 AS DECIMAL(20, 6))
               AS elapsed_seconds
    FROM trips"""


def trip_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each trip's day and month by truncating its start time."""
    return read_table(spark, data_dir, "trips").select(
        "trip_id",
        "starttime",
        day_start("starttime").alias("day"),
        month_start("starttime").alias("month"),
    )


TRIP_CALENDAR_SQL = (
    f"SELECT trip_id, starttime, {DAY} AS day, {MONTH} AS month FROM trips"
)


def trip_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each trip's duration to hours, rounded half away from zero to two decimal places."""
    hours = exact_mean("duration", lit(3600)).alias("hours")
    return read_table(spark, data_dir, "trips").select("trip_id", "duration", hours)


TRIP_HOURS_SQL = """
    SELECT trip_id, duration,
           CAST(sign(duration) * ((abs(duration) + 18) // 36) * 0.01 AS DECIMAL(38, 2)) AS hours
    FROM trips"""


def typed_trip_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the trip id to a string; parse trip order as a number and birth date as a timestamp."""
    return read_table(spark, data_dir, "trips").select(
        col("trip_id").cast("string"),
        parse_whole_number(col("trip_order")).alias("trip_order"),
        parse_date_or_timestamp(col("user_birth_date")).alias("born_on"),
    )


TYPED_TRIP_DETAILS_SQL = rf"""
    SELECT CAST(trip_id AS VARCHAR) AS trip_id, {parse_integer_sql("trip_order")} AS trip_order,
           CASE WHEN regexp_full_match(user_birth_date, '\d{{4}}-\d\d-\d\d([ T][\d:.]+)?')
                THEN TRY_CAST(user_birth_date AS TIMESTAMP) END AS born_on
    FROM trips"""


def stamped_loads(
    spark: SparkSession, data_dir: str, clock: TimestampLike | None = None
) -> DataFrame:
    """Add the same load timestamp to all new trips, defaulting to the current local time."""
    inserted_date = localtimestamp() if clock is None else timestamp_ntz_literal(clock)
    return read_table(spark, data_dir, "trip_loads").withColumn(
        "inserted_date", inserted_date
    )


def trips_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all trips by start time in descending order, with nulls first."""
    trips = read_table(spark, data_dir, "trips")
    return trips.orderBy(desc_nulls_first("starttime"), asc_nulls_last("trip_id"))


TRIPS_NEWEST_FIRST_SQL = """
    SELECT * FROM trips ORDER BY starttime DESC NULLS FIRST, trip_id NULLS LAST"""


def longest_trips(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the top ``count`` trips by reported duration."""
    trips = read_table(spark, data_dir, "trips").select(
        "trip_id", "starttime", "duration"
    )
    tiebreakers = (asc_nulls_last(name) for name in ("trip_id", "starttime"))
    return trips.orderBy(desc_nulls_last("duration"), *tiebreakers).limit(count)


LONGEST_TRIPS_SQL = """
    SELECT trip_id, starttime, duration FROM trips
    ORDER BY duration DESC NULLS LAST, trip_id NULLS LAST, starttime NULLS LAST LIMIT 100"""
