"""Tests for predicate pushdown, column pruning, redundant computation and sort order."""

import pytest

from spokehouse.plans import (
    documents,
    governance,
    loading,
    network,
    reports,
    selections,
    signups,
)
from spokehouse.session import overridden
from tests.support import parse_timestamp, column, get_physical_plan


@pytest.fixture
def plan(spark, small_data):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield lambda job: get_physical_plan(job(spark, small_data))


@pytest.mark.parametrize(
    "job",
    [selections.station_trips, selections.trips_in_month, selections.trips_in_range],
)
def test_time_filter_is_pushed_down_to_parquet(plan, job):
    pushed_filters = plan(job).partition("PushedFilters")[2]
    assert "GreaterThanOrEqual(starttime" in pushed_filters
    assert "LessThan(starttime" in pushed_filters


def test_summary_reads_three_columns(plan):
    read_schema = (
        "ReadSchema: struct<starttime:timestamp_ntz,duration:bigint,user_name:string>"
    )
    assert read_schema in plan(reports.monthly_summary)


def test_masked_columns_are_pruned_from_scan(plan):
    read_schema = plan(governance.mask_by_tag).partition("ReadSchema")[2]
    assert "bike_id" in read_schema
    assert "gender" not in read_schema


@pytest.mark.parametrize(
    "job",
    [documents.flatten_documents, documents.path_extract, governance.mask_documents],
)
def test_native_json_path_parses_once_without_python_udf(plan, job):
    native_plan, _, fallback_plan = plan(job).partition("FileScan")
    assert native_plan.count("parseJson") == 1
    assert "Python" not in native_plan
    assert fallback_plan.index("ArrowEvalPython") < fallback_plan.rindex("parseJson")


def test_csv_line_is_split_once(plan):
    assert plan(loading.load_file_report).count("regexp_extract_all") == 1


def test_nested_documents_are_not_recomputed_for_result(plan):
    assert "Exchange" not in plan(documents.nest_documents)


def test_email_domain_uses_no_python_udf(plan):
    assert "Python" not in plan(signups.email_domain_lenient)


def test_top_routes_limit_is_applied_before_shuffle(plan):
    assert "row_number(), 10, Partial" in plan(network.top_routes)


def test_null_month_sorts_highest(spark, awkward_data):
    summary = reports.monthly_summary(spark, awkward_data).collect()
    *months, last = [row.ride_month for row in summary]
    assert (months, last) == (sorted(months), None)
    counts = reports.monthly_counts(spark, awkward_data).collect()
    assert [row.month for row in counts] == [None, *reversed(months)]


def test_trips_sort_newest_first(spark, awkward_data):
    start_times = [
        row.starttime
        for row in selections.trips_newest_first(spark, awkward_data).collect()
    ]
    assert start_times == sorted(
        start_times,
        key=lambda start: start or parse_timestamp("9999-12-31"),
        reverse=True,
    )


def test_all_rows_in_a_load_share_one_timestamp(spark, small_data):
    assert (
        len(set(column(selections.stamped_loads(spark, small_data), "inserted_date")))
        == 1
    )
    timestamped_df = selections.stamped_loads(
        spark, small_data, clock="2024-03-10 02:30:00"
    )
    assert set(column(timestamped_df, "inserted_date")) == {
        parse_timestamp("2024-03-10 02:30:00")
    }
