"""Jobs that create, load, read and truncate catalog tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from spokehouse.literals import create_literal_df
from spokehouse.operators import facts, stations
from spokehouse.plans.sql_parts import (
    AVG_DURATION,
    MONTH_TOTALS,
    TRIP_SELECT_LIST,
    INTEGER_AVG_DURATION,
)
from spokehouse.schemas import NUMBER, TIME, TRIP_COLUMNS, TRIPS, columns
from spokehouse.sources import catalog
from spokehouse.sources.datasets import register_table, read_table
from spokehouse.workspace import create_scratch_database


def scan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full trips table by its qualified name."""
    return spark.table(
        register_table(spark, data_dir, "trips", create_scratch_database(spark, "scan"))
    )


SCAN_TRIPS_SQL = "SELECT * FROM trips"


def preview_trips(spark: SparkSession, data_dir: str, rows: int = 100) -> DataFrame:
    """Return up to ``rows`` arbitrary rows from the trips table, read through the catalog."""
    table = register_table(
        spark, data_dir, "trips", create_scratch_database(spark, "preview")
    )
    return catalog.preview(spark, table, rows)


def trips_with_wide_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips into a table with DECIMAL(38, 0) numeric columns, casting on insert."""
    table = f"{create_scratch_database(spark, 'typed')}.trips"
    widened_types = {
        f.name: DecimalType(38, 0) if f.dataType == NUMBER else f.dataType
        for f in TRIPS
    }
    catalog.create_table(spark, table, columns(**widened_types))
    catalog.insert_into(table, read_table(spark, data_dir, "trips"))
    return spark.table(table)


TRIPS_WITH_WIDE_NUMBERS_SQL = """
    SELECT * REPLACE (CAST(trip_id AS DECIMAL(38, 0)) AS trip_id,
                      CAST(duration AS DECIMAL(38, 0)) AS duration)
    FROM trips"""


def new_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty table with the trips schema and insert the newly loaded trips."""
    table = f"{create_scratch_database(spark, 'like')}.new_trips"
    catalog.create_table_like(table, read_table(spark, data_dir, "trips"))
    catalog.insert_into(
        table, read_table(spark, data_dir, "trip_loads").select(*TRIP_COLUMNS)
    )
    return spark.table(table)


NEW_TRIPS_TABLE_SQL = f"SELECT {TRIP_SELECT_LIST} FROM trip_loads"


def stations_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table of stations with their departure counts and first and last departure times."""
    stations_df = stations.build_station_directory(read_table(spark, data_dir, "trips"))
    return catalog.create_table_as(
        f"{create_scratch_database(spark, 'stations')}.stations", stations_df
    )


STATIONS_TABLE_SQL = """
    SELECT start_station_id AS station_id, count(*) AS departures,
           min(starttime) AS first_departure, max(starttime) AS last_departure
    FROM trips WHERE start_station_id IS NOT NULL GROUP BY ALL"""


def whole_number_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the monthly fact by position into integer measure columns, rounding the average."""
    table = f"{create_scratch_database(spark, 'insert')}.fact_rides"
    schema = columns(
        month=TIME, number_of_rides=NUMBER, total_duration=NUMBER, avg_duration=NUMBER
    )
    catalog.create_table(spark, table, schema)
    catalog.insert_into(
        table, facts.build_monthly_fact(read_table(spark, data_dir, "trips"))
    )
    return spark.table(table)


WHOLE_NUMBER_FACT_SQL = f"""
    SELECT {MONTH_TOTALS}, {INTEGER_AVG_DURATION} AS avg_duration FROM trips GROUP BY ALL"""


def refilled_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate a fact table made stale by new loads and reload it from all trips."""
    trips = read_table(spark, data_dir, "trips")
    new_trips = read_table(spark, data_dir, "trip_loads").select(*TRIP_COLUMNS)
    table = f"{create_scratch_database(spark, 'refill')}.fact_rides"
    catalog.create_table_as(table, facts.build_monthly_fact(trips))
    catalog.truncate_table(spark, table)
    catalog.insert_into(table, facts.build_monthly_fact(trips.union(new_trips)))
    return spark.table(table)


REFILLED_FACT_SQL = f"""
    SELECT {MONTH_TOTALS}, {AVG_DURATION} AS avg_duration
    FROM (SELECT * FROM trips UNION ALL SELECT {TRIP_SELECT_LIST} FROM trip_loads) GROUP BY ALL"""


def truncate_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, load, truncate, reload and drop a landing table, reporting row and column counts.

    Counts are read from the stored table after each step up to the drop, and show that truncation
    preserves the columns.
    """
    contacts = read_table(spark, data_dir, "contacts")
    table = f"{create_scratch_database(spark, 'reload')}.landing"
    steps = {
        "created": lambda: catalog.create_table_like(table, contacts),
        "loaded": lambda: catalog.insert_into(table, contacts),
        "appended": lambda: catalog.insert_into(table, contacts),
        "truncated": lambda: catalog.truncate_table(spark, table),
        "reloaded": lambda: catalog.insert_into(table, contacts),
    }
    report = []
    for step_no, (step, action) in enumerate(steps.items(), 1):
        action()
        table_df = spark.table(table)
        report.append((step_no, step, table_df.count(), len(table_df.columns)))
    catalog.drop_table(spark, table)
    return create_literal_df(
        spark, report, "step_no int, step string, row_count long, column_count int"
    )


TRUNCATE_RELOAD_SQL = """
    SELECT step_no, step, times * (SELECT count(*) FROM contacts) AS row_count, 6 AS column_count
    FROM (VALUES (1, 'created', 0), (2, 'loaded', 1), (3, 'appended', 2), (4, 'truncated', 0),
                 (5, 'reloaded', 1)) steps (step_no, step, times)"""
