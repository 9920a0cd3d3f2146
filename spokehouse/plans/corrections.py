"""Jobs that apply corrections to stored trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokehouse.csv_format import TRIP_CSV
from spokehouse.operators import changes
from spokehouse.plans.sql_parts import (
    LOADABLE_TRIP_RECORDS,
    AVG_DURATION,
    MONTH_TOTALS,
    TRIP_SELECT_LIST,
)
from spokehouse.sources import catalog
from spokehouse.sources.datasets import read_table
from spokehouse.sources.merge_targets import ChangeFeedTarget, StagedFileTarget
from spokehouse.streaming.replay import LoadReplay
from spokehouse.streaming.trips import MonthlyFactCdcJob
from spokehouse.workspace import create_scratch_database, new_scratch_path

_NEW_ROWS = f"""
    SELECT {TRIP_SELECT_LIST} FROM trip_changes
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY change_id DESC) = 1
        AND op <> 'DELETE'"""


def stage_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged files into a stored copy of the trips table, keyed on ``trip_id``.

    Files with any invalid line are skipped entirely. ``origin`` indicates whether a row was kept,
    updated or inserted.
    """
    trips = read_table(spark, data_dir, "trips")
    target = StagedFileTarget(trips, new_scratch_path(spark, "trips"), "trip_id")
    target.merge(read_table(spark, data_dir, "trip_lines"), TRIP_CSV)
    return target.read()


STAGE_UPSERT_SQL = f"""
    WITH winners AS (
        SELECT {TRIP_SELECT_LIST} FROM {LOADABLE_TRIP_RECORDS} WHERE trip_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY trip_id ORDER BY arrived_at DESC, file_id DESC, line_no DESC) = 1)
    SELECT *, 'kept' AS origin FROM trips ANTI JOIN winners USING (trip_id)
    UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN trips USING (trip_id)
    UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN trips USING (trip_id)"""


def trips_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes into a stored copy of the trips table.

    Changes are ordered by ``change_id``, so out-of-order or duplicate delivery does not affect the
    result.
    """
    trips = read_table(spark, data_dir, "trips")
    target = ChangeFeedTarget(trips, new_scratch_path(spark, "trips"), "trip_id")
    target.merge(read_table(spark, data_dir, "trip_changes"))
    return target.read()


TRIPS_MERGE_CHANGES_SQL = f"""
    SELECT * FROM trips ANTI JOIN trip_changes USING (trip_id) UNION ALL ({_NEW_ROWS})"""


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed's net effect on trips, as rows to delete and rows to insert.

    An update appears as a delete of the old row and an insert of the new one. No-op changes and
    changes that cancel out are omitted to minimize work for downstream replicas.
    """
    trips = read_table(spark, data_dir, "trips")
    change_feed = read_table(spark, data_dir, "trip_changes")
    return changes.net_changes(trips, change_feed, "trip_id")


NET_CHANGES_SQL = f"""
    WITH both_sides AS (
        SELECT *, 'DELETE' AS change_action FROM trips SEMI JOIN trip_changes USING (trip_id)
        UNION ALL SELECT *, 'INSERT' FROM ({_NEW_ROWS}))
    SELECT *, count(DISTINCT change_action) OVER same_id = 2 AS change_is_update
    FROM both_sides WINDOW same_id AS (PARTITION BY trip_id)
    QUALIFY NOT (change_is_update AND count(*) OVER same_id = 2
                 AND count(*) OVER (PARTITION BY {TRIP_SELECT_LIST}) = 2)"""


def fact_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain the monthly fact table as trip updates and deletes stream in.

    When a trip moves to another month, both months are updated. Months with no remaining trips are
    removed.
    """
    replay = LoadReplay.in_halves(
        read_table(spark, data_dir, "trip_changes"), col("changed_at")
    )
    trips = read_table(spark, data_dir, "trips")
    job = MonthlyFactCdcJob(
        replay.table.stream(), new_scratch_path(spark, "fact"), trips
    )
    replay.feed(job)
    return job.read()


FACT_APPLY_CHANGES_SQL = f"""
    SELECT {MONTH_TOTALS}, {AVG_DURATION} AS avg_duration
    FROM ({TRIPS_MERGE_CHANGES_SQL}) GROUP BY ALL"""


def trip_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each changed trip, with a validity interval per version.

    Each insert or update opens a version, and the trip's next change closes it. A deleted trip has
    no current version.
    """
    history = changes.build_version_history(
        read_table(spark, data_dir, "trip_changes"), "trip_id"
    )
    return catalog.create_table_as(
        f"{create_scratch_database(spark, 'history')}.trip_versions", history
    )


TRIP_VERSIONS_SQL = f"""
    SELECT change_id, count(*) FILTER (op <> 'DELETE') OVER in_order AS version_no,
           changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to,
           lead(change_id) OVER in_order IS NULL AS is_current, {TRIP_SELECT_LIST}
    FROM (SELECT DISTINCT * FROM trip_changes)
    WINDOW in_order AS (PARTITION BY trip_id ORDER BY change_id)
    QUALIFY op <> 'DELETE'"""
