"""Tests that streaming jobs return the same result regardless of restarts, reruns or batching."""

import time
from datetime import datetime, timedelta
from functools import partialmethod
from zoneinfo import ZoneInfo

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, rand

from spokehouse.csv_format import CONTACT_CSV, TRIP_CSV
from spokehouse.plans import corrections, incremental, loading, quotas, signups
from spokehouse.schemas import TRIPS
from spokehouse.sources.batch_table import BatchTable
from spokehouse.sources.datasets import read_table
from spokehouse.sources.tracked_table import TrackedTable
from spokehouse.sources.upsert_table import UpsertTable
from spokehouse.streaming.contacts import DomainCountJob, ContactUpsertJob
from spokehouse.streaming.facts import FactLoad, FactUpsert
from spokehouse.streaming.replay import FileReplay
from spokehouse.streaming.reports import load_and_report
from spokehouse.streaming.stations import StationDocumentJob, HourlyDeparturesJob
from spokehouse.streaming.trips import (
    TripDeduplicationJob,
    MonthlyFactCdcJob,
    MonthlySummaryJob,
)
from spokehouse.streaming.usage import UsageAlertJob
from spokehouse.workspace import create_scratch_database
from tests.support import (
    assert_matches_sql,
    parse_timestamp,
    to_multiset,
    column,
    create_df,
)

# Maps each job to its input table, the expression assigning rows to loads, and its reference SQL.
STREAMS = {
    FactUpsert: ("trip_loads", "load_no", incremental.FACT_UPSERT_SQL),
    MonthlySummaryJob: (
        "trip_loads",
        "load_no",
        incremental.STREAM_MONTHLY_SUMMARY_SQL,
    ),
    TripDeduplicationJob: ("trip_loads", "load_no", incremental.STREAM_TRIP_DEDUP_SQL),
    StationDocumentJob: (
        "trip_loads",
        "load_no",
        incremental.STREAM_STATION_DOCUMENTS_SQL,
    ),
    HourlyDeparturesJob: (
        "trip_loads",
        "load_no",
        incremental.STREAM_STATION_HOURS_SQL,
    ),
    UsageAlertJob: (
        "credit_usage",
        "floor(rand(1) * 3)",
        quotas.STREAM_USAGE_ALERTS_SQL,
    ),
    ContactUpsertJob: (
        "contact_lines",
        "pmod(-file_id, 3)",
        signups.STREAM_CONTACTS_UPSERT_SQL,
    ),
}


@pytest.fixture
def despite_crashes(monkeypatch):
    """Inject a crash after each new batch write and return a helper that retries until success.

    The compaction threshold is lowered so that some crashes occur around a compaction.
    """
    init_with_early_compaction = partialmethod(UpsertTable.__init__, compact_after=2)
    monkeypatch.setattr(UpsertTable, "__init__", init_with_early_compaction)
    original_write = BatchTable.write

    def write_then_crash(table, rows, batch_id):
        is_new = not table.has(batch_id)
        result = original_write(table, rows, batch_id)
        if is_new and batch_id >= 0:
            raise RuntimeError("made-up crash")
        return result

    def run_with_retries(action):
        for crash_count in range(10):
            try:
                action()
            except (StreamingQueryException, RuntimeError) as exc:
                assert "made-up crash" in str(exc)
            else:
                assert crash_count > 0
                return
        pytest.fail("The job never finished")

    monkeypatch.setattr(BatchTable, "write", write_then_crash)
    return run_with_retries


def make_tracked_table(df, tmp_path):
    return TrackedTable(
        df.sparkSession, str(tmp_path / "in"), df.drop("load_no").schema
    )


def get_parquet_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in folder.glob("**/*.parquet")}


@pytest.mark.parametrize("job_type", STREAMS)
def test_job_recovers_from_crash_after_every_write(
    spark, awkward_data, tmp_path, despite_crashes, job_type
):
    table_name, load_no_expr, reference_sql = STREAMS[job_type]
    input_df = read_table(spark, awkward_data, table_name).withColumn(
        "load_no", expr(load_no_expr)
    )
    source = make_tracked_table(input_df, tmp_path)

    def make_job():
        return job_type(source.stream(), str(tmp_path / "job"))

    for _ in source.append_each(input_df):
        despite_crashes(lambda: make_job().run())
    mtimes_before = get_parquet_mtimes(tmp_path / "job")
    assert list(source.append_each(input_df)) == []
    make_job().run()
    assert get_parquet_mtimes(tmp_path / "job") == mtimes_before
    assert_matches_sql(make_job().read(), reference_sql, awkward_data)


@pytest.mark.parametrize("job_type", STREAMS)
def test_job_processes_backlog_in_one_run(spark, awkward_data, tmp_path, job_type):
    table_name, load_no_expr, reference_sql = STREAMS[job_type]
    input_df = read_table(spark, awkward_data, table_name).withColumn(
        "load_no", expr(load_no_expr)
    )
    source = make_tracked_table(input_df, tmp_path)
    assert len(list(source.append_each(input_df))) == 3
    job = job_type(source.stream(), str(tmp_path / "job"))
    job.run()
    assert_matches_sql(job.read(), reference_sql, awkward_data)


def test_fact_and_log_recover_from_crashes_with_backlog(
    spark, awkward_data, tmp_path, despite_crashes
):
    input_df = read_table(spark, awkward_data, "trip_loads")
    source = make_tracked_table(input_df, tmp_path)
    job = FactLoad(source, str(tmp_path / "job"), clock=col("loaded_at"))
    loads = source.append_each(input_df)
    next(loads)
    despite_crashes(job.run)
    assert len(list(loads)) == 2
    despite_crashes(job.run)
    log_df = job.tables.log.read().select(
        "load_no", "max_loaded_month", "inserted_date"
    )
    assert_matches_sql(
        job.tables.fact_rows(), incremental.INCREMENTAL_FACT_SQL, awkward_data
    )
    assert_matches_sql(log_df, incremental.CHAINED_LOAD_LOG_SQL, awkward_data)
    assert_matches_sql(job.tables.history(), incremental.LOAD_HISTORY_SQL, awkward_data)


def test_fact_cdc_handles_out_of_order_changes(
    spark, awkward_data, tmp_path, despite_crashes
):
    trips_df = read_table(spark, awkward_data, "trips")
    changes_df = read_table(spark, awkward_data, "trip_changes")
    out_of_order_df = changes_df.withColumn("load_no", floor(rand(1) * 3))
    source = make_tracked_table(out_of_order_df, tmp_path)
    for _ in source.append_each(out_of_order_df):
        job = MonthlyFactCdcJob(source.stream(), str(tmp_path / "job"), trips_df)
        despite_crashes(job.run)
    assert_matches_sql(job.read(), corrections.FACT_APPLY_CHANGES_SQL, awkward_data)


def test_domain_counts_recover_from_crashes(
    spark, awkward_data, tmp_path, despite_crashes
):
    replay = FileReplay(read_table(spark, awkward_data, "contact_lines"), CONTACT_CSV)
    job = DomainCountJob(replay.stage.watch(), str(tmp_path))
    for _ in replay.deliveries():
        despite_crashes(job.run)
    assert_matches_sql(job.read(), signups.STREAM_EMAIL_DOMAINS_SQL, awkward_data)


def test_reports_recover_from_crash_at_every_step(
    spark, awkward_data, tmp_path, despite_crashes
):
    replay = FileReplay(read_table(spark, awkward_data, "trip_lines"), TRIP_CSV)
    stage = replay.stage
    database = create_scratch_database(spark, "test")
    for _ in replay.deliveries():
        despite_crashes(
            lambda: load_and_report(
                spark, stage.path, str(tmp_path), database, stage.format
            )
        )
    summary_df = spark.table(f"{database}.trips_summary")
    fact_df = spark.table(f"{database}.fact_rides")
    assert_matches_sql(summary_df, loading.STAGE_TO_REPORTS_SQL, awkward_data)
    monthly_totals_df = fact_df.groupBy("month").agg(
        F.sum("total_duration"), F.sum("number_of_rides")
    )
    assert to_multiset(monthly_totals_df) == to_multiset(
        summary_df.drop("unique_user_cnt")
    )
    log_df = spark.table(f"{database}.log_fact_rides").select("load_no")
    assert to_multiset(log_df) == to_multiset(fact_df.select("load_no").distinct())


def test_log_enabled_after_first_load_accounts_for_existing_fact_rows(spark, tmp_path):
    source = TrackedTable(spark, str(tmp_path / "in"), TRIPS)
    for day, log_enabled in (
        ("2024-03-05", False),
        ("2024-01-05", True),
        ("2024-02-05", True),
    ):
        source.append(create_df(spark, "trips", [{"starttime": parse_timestamp(day)}]))
        job = FactLoad(source, str(tmp_path / "job"), log_enabled)
        job.run()
    log_df = job.tables.log.read().select("load_no", "max_loaded_month", "late_rows")
    assert to_multiset(log_df) == to_multiset(
        [(2, parse_timestamp("2024-03-01"), 1), (3, parse_timestamp("2024-03-01"), 1)]
    )


def test_job_raises_when_checkpoint_is_missing(spark, tmp_path):
    job = FactLoad(
        TrackedTable(spark, str(tmp_path / "in"), TRIPS), str(tmp_path / "job")
    )
    job.run()
    (tmp_path / "job" / "checkpoint").rename(tmp_path / "mislaid")
    with pytest.raises(FileNotFoundError, match="restore it"):
        job.run()


def test_hourly_window_closes_exactly_seven_days_after_window_end(spark, tmp_path):
    source = TrackedTable(spark, str(tmp_path / "in"), TRIPS)
    job = HourlyDeparturesJob(source.stream(), str(tmp_path / "job"))
    late_ts = parse_timestamp("2024-03-03 01:59:59.999999")
    on_time_ts = parse_timestamp("2024-03-03 02:00:00")
    for event_times in (
        [parse_timestamp("2024-03-10 02:00:00"), late_ts],
        [None],
        [late_ts, on_time_ts],
    ):
        source.append(
            create_df(
                spark,
                "trips",
                [{"starttime": event_time} for event_time in event_times],
            )
        )
        job.run()
    assert column(job.late_trips.read(), "starttime") == [late_ts]
    assert job.closed_hours().collect() == [
        (None, parse_timestamp("2024-03-03 01:00:00"), 1, 1)
    ]


def test_running_job_picks_up_new_loads_and_logs_current_time(spark, tmp_path):
    source = TrackedTable(spark, str(tmp_path / "in"), TRIPS)
    job = FactLoad(source, str(tmp_path / "job"))
    query = job.start(every="100 milliseconds")
    try:
        source.append(
            create_df(
                spark, "trips", [{"duration": 10}] * 101 + [{"duration": 11}] * 99
            )
        )
        deadline = time.monotonic() + 120
        while not job.tables.log.batches() and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert column(job.tables.fact_rows(), "avg_duration") == [11]
    now = datetime.now(ZoneInfo(spark.conf.get("spark.sql.session.timeZone"))).replace(
        tzinfo=None
    )
    (logged_at,) = column(job.tables.log.read(), "inserted_date")
    assert abs(now - logged_at) < timedelta(minutes=5)
