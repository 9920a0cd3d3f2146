"""Nest trips into documents by station and day, and flatten those documents back into rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    parse_json,
    sequence,
    sort_array,
    struct,
    transform,
)

from spokehouse.functions.objects import Shape, build_object, to_json_string
from spokehouse.functions.times import day_start
from spokehouse.operators.keyed import transform_by_group_size, null_safe_join
from spokehouse.operators.sequences import SkewSafeWindow
from spokehouse.session import get_fixed_partition_count

STATION_DAY = ("start_station_id", "day")

# Published trip schemas, mapping each document key to its source column.
TRIP_WITH_RIDER: Shape = {
    "startStation": "start_station_id",
    "duration": "duration",
    "endStation": "end_station_id",
    "membershipType": "membership_type",
    "userDetails": {"userName": "user_name", "userbirthYear": "user_birth_date"},
}
TRIP_WITHOUT_NAME: Shape = {
    "duration": "duration",
    "endStation": "end_station_id",
    "userbirthYear": "user_birth_date",
    "membershipType": "membership_type",
    "verificationMethod": "verification_method",
}
TRIP_WITH_ORIGIN: Shape = {"startStation": "start_station_id", **TRIP_WITHOUT_NAME}
TRIP_COMPACT: Shape = {
    "duration": "duration",
    "endStation": "end_station_id",
    "membershipType": "membership_type",
}

# About 15 MB of JSON.
TRIPS_PER_PAGE = 100_000


def build_trip_elements(
    trips: DataFrame, shape: Shape, *extra_columns: str
) -> DataFrame:
    """Select each trip's station, day and a ``trip`` struct of the given shape."""
    day = day_start("starttime").alias("day")
    return trips.select(
        "start_station_id", day, build_object(shape).alias("trip"), *extra_columns
    )


def collect_trips_exprs() -> list[Column]:
    """Return the ``trip_count`` and ``trips`` aggregates for rows from ``build_trip_elements``."""
    return [
        count("*").alias("trip_count"),
        sort_array(collect_list("trip")).alias("trips"),
    ]


def nest_by_station_day(trips: DataFrame, shape: Shape) -> DataFrame:
    """Collect trips into one sorted array per station and day.

    Grouping by day spreads out a busy station, but each station-day must fit in one row. If that
    is not guaranteed, use ``nest_with_pagination``.
    """
    return (
        build_trip_elements(trips, shape)
        .groupBy(*STATION_DAY)
        .agg(*collect_trips_exprs())
    )


def nest_with_pagination(
    trips: DataFrame, shape: Shape, page_size: int = TRIPS_PER_PAGE
) -> DataFrame:
    """Nest like ``nest_by_station_day``, splitting arrays longer than ``page_size`` across rows.

    ``page`` is zero-based within each station-day, and concatenating the pages in order gives the
    full sorted array. At most one page of trips is collected into any array.
    """
    if page_size < 1:
        raise ValueError("A page must hold at least one trip")

    def nest_single_page(elements: DataFrame) -> DataFrame:
        first_page = lit(0).cast("bigint").alias("page")
        return elements.groupBy(*STATION_DAY).agg(first_page, *collect_trips_exprs())

    return transform_by_group_size(
        build_trip_elements(trips, shape),
        STATION_DAY,
        page_size,
        small=nest_single_page,
        large=lambda elements: _paginate_large_groups(elements, page_size),
    )


def _paginate_large_groups(elements: DataFrame, page_size: int) -> DataFrame:
    # Run-length encode identical trips for the shuffle. A run may span several pages.
    runs = elements.groupBy(*STATION_DAY, "trip").count()
    run_offsets = SkewSafeWindow(
        STATION_DAY, ["trip"], running_sums={"end": col("count")}
    ).over(runs)
    start = col("end") - col("count")
    end = col("end")
    page = col("page")
    pages = sequence(floor(start / page_size), floor((end - 1) / page_size))
    copies_in_page = least(end, (page + 1) * page_size) - greatest(
        start, page * page_size
    )
    sorted_runs = sort_array(collect_list(struct("trip", "copies")))
    expanded_runs = transform(
        sorted_runs, lambda run: array_repeat(run["trip"], run["copies"])
    )
    return (
        run_offsets.withColumn("page", explode(pages))
        .withColumn("copies", copies_in_page.cast("int"))
        # A few runs can expand to many trips, so their pages must not be coalesced into one task.
        .repartition(
            get_fixed_partition_count(elements.sparkSession), *STATION_DAY, "page"
        )
        .groupBy(*STATION_DAY, "page")
        .agg(F.sum("copies").alias("trip_count"), flatten(expanded_runs).alias("trips"))
    )


def to_documents(nested: DataFrame, station_key: str) -> DataFrame:
    """Project nested rows to the document schema ``{<station_key>, day, trips}``.

    Paginated rows keep their ``page`` column so that a page is not mistaken for a full day.
    """
    page_columns = ["page"] if "page" in nested.columns else []
    return nested.select(
        col("start_station_id").alias(station_key), "day", *page_columns, "trips"
    )


def build_day_document_per_trip(
    trips: DataFrame, shape: Shape, station_key: str
) -> DataFrame:
    """Return one row per trip, with a variant ``json`` containing all trips for its station-day.

    A day with n trips produces n documents of n trips each, so limit the input to one station and
    a few days. ``nest_by_station_day`` returns the same data without duplication. Each document is
    distributed across partitions before it is exploded into its copies.
    """
    nested = nest_by_station_day(trips, shape)
    document = build_object(
        {station_key: "start_station_id", "day": "day", "trips": "trips"}
    )
    num_partitions = get_fixed_partition_count(trips.sparkSession)
    last_index = col("trip_count") - 1
    return (
        nested.select(
            *STATION_DAY,
            "trip_count",
            parse_json(to_json_string(document)).alias("json"),
        )
        .withColumn(
            "share",
            explode(sequence(lit(0), least(last_index, lit(num_partitions - 1)))),
        )
        .repartition(num_partitions, *STATION_DAY, "share")
        .withColumn("copy", explode(sequence("share", last_index, lit(num_partitions))))
        .select("json")
    )


def with_station_day_values(trips: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``day`` and an array ``name`` of the sorted distinct ``column`` values per station-day."""
    trips_with_day = trips.withColumn("day", day_start("starttime"))
    daily_values = trips_with_day.groupBy(*STATION_DAY).agg(
        sort_array(collect_set(column)).alias(name)
    )
    return null_safe_join(trips_with_day, daily_values, STATION_DAY)


def build_trip_documents(trips: DataFrame) -> DataFrame:
    """Build a JSON document for each trip, including the ride types at its station that day."""
    document = build_object(
        {
            "StartStationId": "start_station_id",
            "day": "day",
            "rideType": "ride_types",
            "tripDetails": {"endStationId": "end_station_id", "duration": "duration"},
        }
    )
    return with_station_day_values(trips, "ride_type", "ride_types").select(
        "trip_id",
        *STATION_DAY,
        "ride_types",
        "end_station_id",
        "duration",
        to_json_string(document).alias("json"),
    )


def unnest(documents: DataFrame) -> DataFrame:
    """Flatten typed ``{stationName, day, trips}`` documents to a row per ``TRIP_WITH_RIDER`` trip."""
    return documents.select("day", "stationName", inline("trips")).select(
        col("day").alias("start_time"),
        col("stationName").alias("start_station"),
        "duration",
        col("endStation").alias("end_station"),
        col("membershipType").alias("membership_type"),
        col("userDetails.userName").alias("user_name"),
        col("userDetails.userbirthYear").alias("user_birth_year"),
    )
