"""Jobs that analyze the station network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from spokehouse.operators import nesting, ranking, stations
from spokehouse.plans.sql_parts import DAY, MONTH, TOTAL_DURATION
from spokehouse.sources.datasets import read_table


def station_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct rider count for each start station."""
    trips = read_table(spark, data_dir, "trips")
    return trips.groupBy("start_station_id").agg(
        count_distinct("user_name").alias("riders")
    )


STATION_RIDERS_SQL = """
    SELECT start_station_id, count(DISTINCT user_name) AS riders FROM trips GROUP BY ALL"""


def station_hours_in_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per station and hour, adding an array of that day's hourly counts."""
    return stations.build_hourly_departure_profiles(
        read_table(spark, data_dir, "trips")
    )


STATION_HOURS_IN_DAY_SQL = f"""
    SELECT *, list_sort(list({{'hour': hour, 'departures': departures}})
                        OVER (PARTITION BY start_station_id, day)) AS whole_day
    FROM (SELECT start_station_id, {DAY} AS day, CAST(hour(starttime) AS INTEGER) AS hour,
                 count(*) AS departures
          FROM trips WHERE starttime IS NOT NULL GROUP BY ALL)"""


def bike_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's bike type with the distinct types for its start station and day."""
    trips = read_table(spark, data_dir, "trips")
    with_bike_types = nesting.with_station_day_values(trips, "bike_type", "bike_types")
    return with_bike_types.select(
        "trip_id", *nesting.STATION_DAY, "bike_type", "bike_types"
    )


BIKE_CHOICES_SQL = f"""
    SELECT trip_id, start_station_id, {DAY} AS day, bike_type,
           list_sort(list_distinct(list(bike_type) OVER (PARTITION BY start_station_id, {DAY})))
               AS bike_types
    FROM trips"""


def station_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and arrivals per station and day, with the cumulative net flow of bikes.

    A cumulative net flow that keeps rising or falling indicates that a station needs rebalancing.
    Departures are counted on the trip's start date and arrivals on its stop date.
    """
    return stations.compute_daily_flows(read_table(spark, data_dir, "trips"))


STATION_DAILY_FLOWS_SQL = f"""
    SELECT *, CAST(sum(net_flow) OVER (PARTITION BY station_id ORDER BY day) AS BIGINT)
                  AS running_net_flow
    FROM (SELECT station_id, day, count(*) FILTER (bikes < 0) AS departures,
                 count(*) FILTER (bikes > 0) AS arrivals, CAST(sum(bikes) AS BIGINT) AS net_flow
          FROM (SELECT start_station_id AS station_id, {DAY} AS day, -1 AS bikes FROM trips
                UNION ALL SELECT end_station_id, date_trunc('day', stoptime), 1 FROM trips)
          WHERE station_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL)"""


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten busiest station-to-station routes of each month.

    Routes are directed, and ties are broken by station id to keep the ranking deterministic.
    """
    return stations.get_top_routes(read_table(spark, data_dir, "trips"))


TOP_ROUTES_SQL = f"""
    SELECT ride_month,
           CAST(row_number() OVER (PARTITION BY ride_month
                ORDER BY number_of_trips DESC, start_station_id, end_station_id) AS INTEGER)
               AS position,
           * EXCLUDE (ride_month)
    FROM (SELECT {MONTH} AS ride_month, start_station_id, end_station_id,
                 count(*) AS number_of_trips, {TOTAL_DURATION}
          FROM trips
          WHERE starttime IS NOT NULL AND start_station_id || end_station_id IS NOT NULL
          GROUP BY ALL)
    QUALIFY position <= 10"""


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bike relocations between one trip's end station and the next trip's start station.

    Returns the number of relocations and distinct bikes for each station pair.
    """
    return stations.bike_relocations(read_table(spark, data_dir, "trips"))


BIKE_RELOCATIONS_SQL = """
    SELECT from_station, to_station, count(*) AS relocations, count(DISTINCT bike_id) AS bike_count
    FROM (SELECT bike_id, start_station_id AS to_station,
                 lag(end_station_id) OVER (PARTITION BY bike_id
                     ORDER BY starttime, trip_id, start_station_id, end_station_id) AS from_station
          FROM (SELECT DISTINCT bike_id, starttime, trip_id, start_station_id, end_station_id
                FROM trips WHERE bike_id IS NOT NULL AND starttime IS NOT NULL))
    WHERE from_station <> to_station GROUP BY ALL"""


def station_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by PageRank, treating each trip as a directed edge.

    The score is the fraction of time that a random walk over the trip graph spends at the station.
    Scores sum to 1.
    """
    return ranking.compute_station_pagerank(read_table(spark, data_dir, "trips"))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per day, for fleet sizing.

    A trip is active from its start (inclusive) to its stop (exclusive) and may span multiple days.
    ``peak_at`` is when the peak is first reached, and ``carried_over`` counts the trips from
    earlier days that are still active at midnight.
    """
    return stations.compute_daily_peak_concurrency(read_table(spark, data_dir, "trips"))


PEAK_CONCURRENT_TRIPS_SQL = f"""
    WITH timed AS (SELECT starttime, stoptime, {DAY} AS day FROM trips WHERE stoptime > starttime),
    levels AS (
        SELECT time, CAST(date_trunc('day', time) AS TIMESTAMP) AS day,
               CAST(sum(sum(change)) OVER (ORDER BY time) AS BIGINT) AS level,
               count(*) FILTER (change = 1) AS starts
        FROM (SELECT starttime AS time, 1 AS change FROM timed
              UNION ALL SELECT stoptime, -1 FROM timed UNION ALL SELECT day, 0 FROM timed)
        GROUP BY time)
    SELECT day, max(level) AS peak_trips, first(time ORDER BY level DESC, time) AS peak_at,
           first(level - starts ORDER BY time) AS carried_over
    FROM levels SEMI JOIN timed USING (day) GROUP BY day"""
