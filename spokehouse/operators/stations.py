"""Reports on station activity and bike movements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    hour,
    inline,
    isnotnull,
    lit,
    min_by,
    row_number,
    sort_array,
    stack,
    struct,
    when,
    zeroifnull,
)

from spokehouse.functions.objects import build_object
from spokehouse.functions.times import day_start, month_start
from spokehouse.operators.sequences import SkewSafeWindow
from spokehouse.workspace import materialize


def build_station_directory(trips: DataFrame) -> DataFrame:
    """Return the departure count and the first and last departure times per start station."""
    departures = trips.filter(isnotnull("start_station_id"))
    return departures.groupBy(col("start_station_id").alias("station_id")).agg(
        count("*").alias("departures"),
        F.min("starttime").alias("first_departure"),
        F.max("starttime").alias("last_departure"),
    )


def build_hourly_departure_profiles(trips: DataFrame) -> DataFrame:
    """Count departures per station and hour, with the day's hourly counts in ``whole_day``.

    Trips are aggregated before the window collects them, so each array has at most 24 elements.
    """
    hourly_counts = (
        trips.filter(isnotnull("starttime"))
        .groupBy(
            "start_station_id",
            day_start("starttime").alias("day"),
            hour("starttime").alias("hour"),
        )
        .agg(count("*").alias("departures"))
    )
    day_window = Window.partitionBy("start_station_id", "day")
    daily_profile = sort_array(
        collect_list(struct("hour", "departures")).over(day_window)
    )
    return hourly_counts.withColumn("whole_day", daily_profile)


def compute_daily_flows(trips: DataFrame) -> DataFrame:
    """Count departures and arrivals per station and day, with the running net flow of bikes.

    Trips are scanned once, and each window partition has one row per calendar day.
    """
    events = array(
        _build_station_event("start_station_id", "starttime", arrives=False),
        _build_station_event("end_station_id", "stoptime", arrives=True),
    )
    flows = (
        trips.select(inline(events))
        .dropna(subset=["station_id", "day"])
        .groupBy("station_id", "day")
        .agg(
            count_if(~col("arrives")).alias("departures"),
            count_if("arrives").alias("arrivals"),
        )
        .withColumn("net_flow", col("arrivals") - col("departures"))
    )
    running_window = Window.partitionBy("station_id").orderBy("day")
    return flows.withColumn("running_net_flow", F.sum("net_flow").over(running_window))


def _build_station_event(station_col: str, time_col: str, arrives: bool) -> Column:
    return build_object(
        {"station_id": station_col, "day": day_start(time_col), "arrives": lit(arrives)}
    )


def get_top_routes(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` routes by trip count for each month.

    Each task keeps only its local top N before the final shuffle.
    """
    route_keys = ["start_station_id", "end_station_id"]
    route_totals = (
        trips.dropna(subset=["starttime", *route_keys])
        .groupBy(month_start("starttime").alias("ride_month"), *route_keys)
        .agg(
            count("*").alias("number_of_trips"),
            F.sum("duration").alias("total_duration"),
        )
    )
    rank_window = Window.partitionBy("ride_month").orderBy(
        desc("number_of_trips"), *route_keys
    )
    return (
        route_totals.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select(
            "ride_month", "position", *route_keys, "number_of_trips", "total_duration"
        )
    )


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Count, per station pair, how often a bike arrived at one and next departed from the other."""
    order_cols = ["starttime", "trip_id", "start_station_id", "end_station_id"]
    bike_trips = trips.dropna(subset=["bike_id", "starttime"]).select(
        "bike_id", *order_cols
    )
    lead_cols = {"to_station": col("start_station_id")}
    bike_window = SkewSafeWindow(["bike_id"], order_cols, next_values=lead_cols)
    return (
        bike_window.over(bike_trips, merge_ties=lambda df: df.distinct())
        .filter(col("end_station_id") != col("to_station"))
        .groupBy(col("end_station_id").alias("from_station"), "to_station")
        .agg(
            count("*").alias("relocations"),
            count_distinct("bike_id").alias("bike_count"),
        )
    )


def compute_daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return the peak concurrent trip count and its timestamp for each day on which a trip starts.

    Start and end events are netted per timestamp and accumulated within each day. The carryover
    from earlier days is added afterwards, using a window with one row per calendar day.
    """
    events = stack(lit(2), "starttime", lit(1), "stoptime", lit(-1)).alias(
        "time", "change"
    )
    deltas = (
        trips.filter(col("stoptime") > col("starttime"))
        .select(events)
        .groupBy(day_start("time").alias("day"), "time")
        .agg(F.sum("change").alias("net"), count_if(col("change") > 0).alias("starts"))
    )
    day_window = SkewSafeWindow(["day"], ["time"], running_sums={"rise": col("net")})
    ending_at_midnight = when(col("time") == col("day"), col("starts") - col("net"))
    daily_stats = day_window.over(materialize(deltas, "instants")).groupBy("day")
    daily_stats = daily_stats.agg(
        F.sum("net").alias("net"),
        F.sum("starts").alias("starts"),
        zeroifnull(F.sum(ending_at_midnight)).alias("ended"),
        F.max("rise").alias("rise"),
        min_by("time", struct(-col("rise"), "time")).alias("risen_at"),
    )
    prior_days_net = F.sum("net").over(Window.orderBy("day")) - col("net")
    carryover = col("before") - col("ended")
    intraday_peak = col("before") + col("rise")
    return (
        daily_stats.withColumn("before", prior_days_net)
        .filter(col("starts") > 0)
        .select(
            "day",
            greatest(carryover, intraday_peak).alias("peak_trips"),
            when(intraday_peak > carryover, col("risen_at"))
            .otherwise(col("day"))
            .alias("peak_at"),
            carryover.alias("carried_over"),
        )
    )
