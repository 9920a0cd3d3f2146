"""Jobs that incrementally process loads appended to a change-tracked trips table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from spokehouse.functions.predicates import in_month
from spokehouse.functions.times import TimestampLike
from spokehouse.literals import create_literal_df
from spokehouse.plans.sql_parts import (
    DAY,
    AVG_DURATION,
    MONTH,
    MONTH_TOTALS,
    SUMMARY_MEASURES,
    TRIP_SELECT_LIST,
    INTEGER_AVG_DURATION,
)
from spokehouse.schemas import TRIP_COLUMNS, TRIPS
from spokehouse.sources import catalog
from spokehouse.sources.datasets import read_table
from spokehouse.sources.tracked_table import TrackedTable
from spokehouse.streaming.facts import FactLoad, FactUpsert, CatalogTableFactLoad
from spokehouse.streaming.replay import LoadReplay
from spokehouse.streaming.stations import StationDocumentJob, HourlyDeparturesJob
from spokehouse.streaming.trips import TripDeduplicationJob, MonthlySummaryJob
from spokehouse.workspace import create_scratch_database, new_scratch_path

_STORED_FACT = f"{MONTH_TOTALS}, {INTEGER_AVG_DURATION} AS avg_duration"
_WITH_LATEST_EARLIER_START = """(
    SELECT *, (SELECT max(starttime) FROM trip_loads e WHERE e.load_no < l.load_no) AS reached
    FROM trip_loads l)"""


def monthly_fact_tasks(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[TimestampLike] = ("2024-01-01", "2024-02-01", "2024-03-01"),
) -> DataFrame:
    """Append trips month by month, aggregate each batch into the fact table, and log the run.

    Returns each run's fact row joined with the latest loaded month from its log entry.
    """
    trips_df = read_table(spark, data_dir, "trips")
    tracked_table, job = _create_tracked_trips(spark, logged=True)
    for month in months:
        tracked_table.append(trips_df.filter(in_month("starttime", month)))
        job.run()
    # Simulate the next scheduled run, which is a no-op because no changes are pending.
    job.run()
    log_df = job.tables.log.read().select("load_no", "max_loaded_month")
    runs_df = job.tables.fact_rows().join(log_df, "load_no")
    return runs_df.select(col("load_no").cast("int").alias("run_no"), "*").drop(
        "load_no"
    )


MONTHLY_FACT_TASKS_SQL = f"""
    SELECT CAST(month(month) AS INTEGER) AS run_no, *, month AS max_loaded_month
    FROM (SELECT {_STORED_FACT} FROM trips
          WHERE starttime >= '2024-01-01' AND starttime < '2024-04-01' GROUP BY ALL)"""


def changes_pending(
    spark: SparkSession, data_dir: str, month: TimestampLike = "2024-01-01"
) -> DataFrame:
    """Report whether a tracked table has pending changes as rows are appended, read and consumed.

    A scheduler can use this check to skip empty runs. Rows remain pending until they are
    consumed.
    """
    trips_df = read_table(spark, data_dir, "trips")
    tracked_table, job = _create_tracked_trips(spark)
    steps = {
        "tracked": lambda: None,
        "appended": lambda: tracked_table.append(
            trips_df.filter(in_month("starttime", month))
        ),
        "peeked": lambda: _force_scan(job.pending()),
        "consumed": job.run,
    }
    report_rows = []
    for step_no, (step, action) in enumerate(steps.items(), 1):
        action()
        report_rows.append((step_no, step, job.has_pending(), job.pending().count()))
    schema = "step_no int, step string, has_data boolean, pending_rows bigint"
    return create_literal_df(spark, report_rows, schema)


CHANGES_PENDING_SQL = f"""
    SELECT step_no, step, waiting * n > 0 AS has_data, waiting * n AS pending_rows
    FROM (SELECT *, (SELECT count(*) FROM trips WHERE {MONTH} = '2024-01-01') AS n
          FROM (VALUES (1, 'tracked', 0), (2, 'appended', 1), (3, 'peeked', 1), (4, 'consumed', 0))
               steps (step_no, step, waiting))"""


def changes_peek(
    spark: SparkSession, data_dir: str, consumed_through: int = 6
) -> DataFrame:
    """Read the pending changes twice to show that reading does not consume them.

    Loads up to and including ``consumed_through`` are consumed first, so only rows from later
    loads are returned.
    """
    job = _create_partially_consumed_load(spark, data_dir, consumed_through)
    _force_scan(job.pending())
    return job.pending()


CHANGES_PEEK_SQL = f"""
    SELECT {TRIP_SELECT_LIST}, 'INSERT' AS change_action, false AS change_is_update
    FROM trip_loads WHERE load_no > 6"""


def pending_change_kinds(
    spark: SparkSession, data_dir: str, consumed_through: int = 6
) -> DataFrame:
    """Count the pending changes by their action and update flag."""
    pending_df = _create_partially_consumed_load(
        spark, data_dir, consumed_through
    ).pending()
    return pending_df.groupBy("change_action", "change_is_update").agg(
        count("*").alias("changes")
    )


PENDING_CHANGE_KINDS_SQL = f"""
    SELECT change_action, change_is_update, count(*) AS changes
    FROM ({CHANGES_PEEK_SQL}) GROUP BY ALL"""


def catch_up_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the entire backlog of appended trips in one run, producing one fact row per month."""
    tracked_table, job = _create_tracked_trips(spark)
    tracked_table.append(
        read_table(spark, data_dir, "trip_loads").select(*TRIP_COLUMNS)
    )
    job.run()
    return job.tables.fact_rows().drop("load_no")


CATCH_UP_FACT_SQL = f"SELECT {_STORED_FACT} FROM trip_loads GROUP BY ALL"


def incremental_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each load's monthly aggregates to the fact table; late-arriving trips add new rows.

    The table is append-only, so it shows what each load contributed. The average duration is
    stored as an integer.
    """
    replay = _create_load_replay(spark, data_dir)
    job = FactLoad(replay.table, new_scratch_path(spark, "fact"), logged=False)
    replay.feed(job)
    return job.tables.fact_rows()


INCREMENTAL_FACT_SQL = f"SELECT load_no, {_STORED_FACT} FROM trip_loads GROUP BY ALL"


def chained_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each fact load, log the fact table's latest month with the load's timestamp.

    The month is the maximum over the whole fact table, so a load containing only late-arriving
    trips does not lower it.
    """
    replay = _create_load_replay(spark, data_dir)
    job = FactLoad(
        replay.table, new_scratch_path(spark, "fact"), clock=col("loaded_at")
    )
    replay.feed(job)
    return job.tables.log.read().select("load_no", "max_loaded_month", "inserted_date")


CHAINED_LOAD_LOG_SQL = f"""
    SELECT load_no, max(max({MONTH})) OVER (ORDER BY load_no) AS max_loaded_month,
           max(loaded_at) AS inserted_date
    FROM trip_loads GROUP BY load_no"""


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fact table's loads, newest first, with their total and late row counts.

    A row is late if an earlier load already contained a later month.
    """
    replay = _create_load_replay(spark, data_dir)
    job = FactLoad(replay.table, new_scratch_path(spark, "fact"))
    replay.feed(job)
    return job.tables.history()


LOAD_HISTORY_SQL = f"""
    SELECT load_no, max(loaded_at) AS loaded_at, count(*) AS row_count,
           count(DISTINCT [{MONTH}]) AS fact_rows,
           count(*) FILTER ({MONTH} < date_trunc('month', reached)) AS late_rows,
           CAST(row_number() OVER (ORDER BY load_no DESC) AS INTEGER) AS position
    FROM {_WITH_LATEST_EARLIER_START} GROUP BY load_no"""


def named_table_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture three inserts into a catalog table of trips with two independent change trackers.

    Tracker 'early' starts before the first insert and consumes after each. Tracker 'late' starts
    after the first and consumes once, at the end. Each ignores rows that existed when it started.
    Returns the monthly facts from both trackers.
    """
    table = f"{create_scratch_database(spark, 'tracking')}.trips"
    base_path = new_scratch_path(spark, "trackers")
    catalog.create_table_as(table, read_table(spark, data_dir, "trips"))
    loads_df = read_table(spark, data_dir, "trip_loads")

    def insert_loads(condition: str) -> None:
        catalog.insert_into(table, loads_df.filter(condition).select(*TRIP_COLUMNS))

    def read_facts(tracker_name: str, job: CatalogTableFactLoad) -> DataFrame:
        labels = lit(tracker_name).alias("tracker"), col("run_no").cast("int")
        return job.fact.read().select(
            *labels, "month", "number_of_rides", "total_duration"
        )

    early_job = CatalogTableFactLoad(spark, table, f"{base_path}/early")
    insert_loads("load_no <= 3")
    early_job.run(1)
    late_job = CatalogTableFactLoad(spark, table, f"{base_path}/late")
    insert_loads("load_no BETWEEN 4 AND 6")
    early_job.run(2)
    insert_loads("load_no > 6")
    # A new job with the same path resumes from the stored checkpoint.
    early_job = CatalogTableFactLoad(spark, table, f"{base_path}/early")
    early_job.run(3)
    late_job.run(3)
    return read_facts("early", early_job).union(read_facts("late", late_job))


NAMED_TABLE_TRACKING_SQL = f"""
    SELECT 'early' AS tracker, if(load_no <= 3, 1, if(load_no <= 6, 2, 3)) AS run_no, {MONTH_TOTALS}
    FROM trip_loads GROUP BY ALL
    UNION ALL SELECT 'late', 3, {MONTH_TOTALS} FROM trip_loads WHERE load_no > 3 GROUP BY ALL"""


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each load into a fact table keyed by month; late-arriving trips update existing rows.

    The table always matches a full rebuild from all loads so far, and records the last load that
    updated each month.
    """
    replay = _create_load_replay(spark, data_dir)
    job = FactUpsert(replay.table.stream(), new_scratch_path(spark, "fact"))
    replay.feed(job)
    return job.read()


FACT_UPSERT_SQL = f"""
    SELECT {MONTH_TOTALS}, {AVG_DURATION} AS avg_duration, max(load_no) AS last_load_no
    FROM trip_loads GROUP BY ALL"""


def stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the monthly summary, with exact distinct rider counts, as loads arrive.

    After each load, the published summary matches ``monthly_summary`` over all loads so far.
    """
    replay = _create_load_replay(spark, data_dir)
    job = MonthlySummaryJob(replay.table.stream(), new_scratch_path(spark, "summary"))
    replay.feed(job)
    return job.read()


STREAM_MONTHLY_SUMMARY_SQL = f"""
    SELECT {MONTH} AS ride_month, {SUMMARY_MEASURES} FROM trip_loads GROUP BY ALL"""


def stream_trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming trips, appending each row once even if a later load redelivers it.

    Only exact duplicates are dropped. A corrected trip is a new row even though its ID exists.
    """
    replay = _create_load_replay(spark, data_dir)
    job = TripDeduplicationJob(
        replay.table.stream(), new_scratch_path(spark, "distinct-trips")
    )
    replay.feed(job)
    return job.read()


STREAM_TRIP_DEDUP_SQL = f"""
    SELECT {TRIP_SELECT_LIST}, min(load_no) AS first_load_no FROM trip_loads GROUP BY ALL"""


def stream_station_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one document per station and day, merging late-arriving trips into existing ones.

    Each document contains its trips in sorted order and records the last load that updated it.
    """
    replay = _create_load_replay(spark, data_dir)
    job = StationDocumentJob(
        replay.table.stream(), new_scratch_path(spark, "station-documents")
    )
    replay.feed(job)
    return job.read()


STREAM_STATION_DOCUMENTS_SQL = f"""
    SELECT start_station_id, {DAY} AS day, count(*) AS trip_count, max(load_no) AS last_load_no,
           list({{'duration': duration, 'endStation': end_station_id,
                  'membershipType': membership_type}}
                ORDER BY duration NULLS FIRST, end_station_id NULLS FIRST,
                         membership_type NULLS FIRST) AS trips
    FROM trip_loads GROUP BY ALL"""


def stream_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per station in hourly windows, counting late-arriving trips separately.

    A window is finalized once the watermark (the latest event time minus one week) reaches its
    end. Trips that arrive for a finalized window count as ``late_departures``.
    """
    replay = _create_load_replay(spark, data_dir)
    job = HourlyDeparturesJob(
        replay.table.stream(), new_scratch_path(spark, "station-hours")
    )
    replay.feed(job)
    return job.read()


STREAM_STATION_HOURS_SQL = f"""
    SELECT start_station_id, hour_start, count(*) FILTER (too_late IS NOT TRUE) AS departures,
           count(*) FILTER (too_late) AS late_departures
    FROM (SELECT *, date_trunc('hour', starttime) AS hour_start,
                 hour_start + INTERVAL 1 HOUR <= reached - INTERVAL 7 DAY AS too_late
          FROM {_WITH_LATEST_EARLIER_START} WHERE starttime IS NOT NULL)
    GROUP BY ALL"""


def _create_load_replay(spark: SparkSession, data_dir: str) -> LoadReplay:
    return LoadReplay(read_table(spark, data_dir, "trip_loads"))


def _create_tracked_trips(
    spark: SparkSession, logged: bool = False
) -> tuple[TrackedTable, FactLoad]:
    """Create an empty tracked table with the trips schema, and the job that consumes it."""
    tracked_table = TrackedTable(spark, new_scratch_path(spark, "tracked"), TRIPS)
    return tracked_table, FactLoad(
        tracked_table, new_scratch_path(spark, "fact"), logged
    )


def _create_partially_consumed_load(
    spark: SparkSession, data_dir: str, consumed_through: int
) -> FactLoad:
    loads_df = read_table(spark, data_dir, "trip_loads")
    should_consume = col("load_no") <= consumed_through
    tracked_table, job = _create_tracked_trips(spark)
    tracked_table.append(loads_df.filter(should_consume).select(*TRIP_COLUMNS))
    job.run()
    tracked_table.append(loads_df.filter(~should_consume).select(*TRIP_COLUMNS))
    return job


def _force_scan(df: DataFrame) -> None:
    """Force a full scan of the DataFrame by writing it to the noop sink."""
    df.write.format("noop").mode("append").save()
