"""Data quality jobs for the trips table."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators import quality
from spokehouse.schemas import TEXT, TRIPS
from spokehouse.sources import catalog
from spokehouse.sources.datasets import read_table
from spokehouse.workspace import create_scratch_database


def trips_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips and flag the trip IDs that still have conflicting rows.

    Exact duplicates are safe to collapse, and ``copies`` holds the original row count. Rows that
    share an ID but differ in other columns need manual review, so they are all retained.
    """
    return quality.deduplicate(read_table(spark, data_dir, "trips"), "trip_id")


TRIPS_DEDUPLICATE_SQL = """
    SELECT *, count(trip_id) OVER (PARTITION BY trip_id) > 1 AS id_conflict
    FROM (SELECT *, count(*) AS copies FROM trips GROUP BY ALL)"""


def trips_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each trips column: null, distinct and empty-string counts, and max string length.

    Strings are compared exactly, so unexpectedly high cardinality suggests inconsistent casing or
    whitespace.
    """
    return quality.profile_columns(read_table(spark, data_dir, "trips"))


def _column_profile_sql(name: str, is_text: bool) -> str:
    empty_count_sql = f"count(*) FILTER ({name} = '')" if is_text else "NULL"
    max_length_sql = f"max(length({name}))" if is_text else "NULL"
    return f"""
        SELECT '{name}' AS column_name, count(*) AS row_count,
               count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
               CAST({empty_count_sql} AS BIGINT) AS empty_count, CAST({max_length_sql} AS INTEGER) AS max_length
        FROM trips"""


TRIPS_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _column_profile_sql(field.name, field.dataType == TEXT) for field in TRIPS
)


def trips_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine trips that violate an integrity rule, and count the failures per rule.

    The rules cover missing or duplicate IDs, missing timestamps or stations, stop times before
    start times, and duration mismatches. The report has one row per rule, and a trip can fail
    several rules.
    """
    trips = read_table(spark, data_dir, "trips")
    quarantine_table = f"{create_scratch_database(spark, 'quality')}.trips_quarantine"
    return quality.build_rule_report(
        trips,
        catalog.create_table_as(quarantine_table, quality.find_invalid_trips(trips)),
    )


_RULES = {
    "missing_id": "trip_id IS NULL",
    "repeated_id": "trip_id IN (SELECT trip_id FROM trips GROUP BY trip_id HAVING count(*) > 1)",
    "missing_time": "starttime IS NULL OR stoptime IS NULL",
    "missing_station": "nullif(start_station_id, '') || nullif(end_station_id, '') IS NULL",
    "stop_before_start": "stoptime < starttime",
    "duration_mismatch": """
        abs(CAST(duration AS HUGEINT) * 1000000 - (epoch_us(stoptime) - epoch_us(starttime)))
            > 1000000""",
}
TRIPS_QUALITY_CHECKS_SQL = " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule, count(*) FILTER ({failure_condition}) AS failed_rows, count(*) AS checked_rows
        FROM trips"""
    for rule, failure_condition in _RULES.items()
)
