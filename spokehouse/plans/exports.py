"""Jobs that export trips to Parquet."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from spokehouse.folders import list_files_recursive
from spokehouse.functions.predicates import in_time_range
from spokehouse.functions.times import TimestampLike
from spokehouse.operators.facts import ride_month
from spokehouse.plans.sql_parts import MONTH, TOTAL_DURATION, TRIP_SELECT_LIST
from spokehouse.schemas import TRIP_COLUMNS, TRIPS
from spokehouse.sources import catalog, parquet_files
from spokehouse.sources.datasets import read_table
from spokehouse.sources.monthly_export import export_by_month, refresh_export
from spokehouse.workspace import create_scratch_database, new_scratch_path

_log = logging.getLogger(__name__)


def parquet_unload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all trips with upper-case column names, then read the files back."""
    output_path = new_scratch_path(spark, "export")
    parquet_files.export_parquet(read_table(spark, data_dir, "trips"), output_path)
    return spark.read.parquet(output_path)


PARQUET_UNLOAD_SQL = f"SELECT {', '.join(f'{name} AS {name.upper()}' for name in TRIP_COLUMNS)} FROM trips"


def trips_parquet_round_trip(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = "2024-02-01",
    end: TimestampLike = "2024-02-04",
) -> DataFrame:
    """Export a time range of trips, reload it into a table with the same schema, and compare counts.

    Returns the reloaded table to demonstrate that a consumer can restore the rows exactly.
    """
    trips_df = read_table(spark, data_dir, "trips")
    output_path = new_scratch_path(spark, "export")
    exported_count = parquet_files.export_parquet(
        trips_df.filter(in_time_range("starttime", start, end)), output_path
    )
    _log.info(
        "Exported %d rows in %d files",
        exported_count,
        len(list_files_recursive(spark, output_path)),
    )

    target_table = f"{create_scratch_database(spark, 'export')}.trips_parquet"
    catalog.create_table_like(target_table, trips_df)
    parquet_files.load_into_table(spark, target_table, output_path)
    loaded_count = spark.table(target_table).count()
    if loaded_count != exported_count:
        raise RuntimeError(f"Exported {exported_count} rows, but loaded {loaded_count}")
    return spark.table(target_table)


TRIPS_PARQUET_ROUND_TRIP_SQL = """
    SELECT * FROM trips WHERE starttime >= '2024-02-01' AND starttime < '2024-02-04'"""


def monthly_export_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a month-partitioned export with new loads, overwriting only the affected partitions.

    Returns monthly totals from the exported files and whether each partition was overwritten.
    """
    trips_df = read_table(spark, data_dir, "trips")
    new_trips_df = read_table(spark, data_dir, "trip_loads").select(*TRIP_COLUMNS)
    output_path = new_scratch_path(spark, "monthly-export")
    export_by_month(trips_df, output_path)
    refreshed_months = refresh_export(
        trips_df.union(new_trips_df), new_trips_df, output_path
    )
    return (
        spark.read.schema(TRIPS)
        .parquet(output_path)
        .groupBy(ride_month())
        .agg(count("*").alias("row_count"), F.sum("duration").alias("total_duration"))
        .withColumn("refreshed", refreshed_months.contain("month"))
    )


MONTHLY_EXPORT_REFRESH_SQL = f"""
    SELECT {MONTH} AS month, count(*) AS row_count, {TOTAL_DURATION}, bool_or(is_new) AS refreshed
    FROM (SELECT *, false AS is_new FROM trips UNION ALL SELECT {TRIP_SELECT_LIST}, true FROM trip_loads)
    GROUP BY ALL"""
