"""Test data skew handling: hot keys are split across tasks without changing results."""

import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    lag,
    lead,
    lit,
    spark_partition_id,
    when,
)

from spokehouse.operators import nesting, paths, quality
from spokehouse.operators.keyed import broadcast_if_small, null_safe_join
from spokehouse.operators.sequences import SkewSafeWindow
from spokehouse.plans.directory import discover_jobs, get_reference_sql
from spokehouse.session import overridden
from spokehouse.sources.datasets import read_table
from spokehouse.sources.upsert_table import UpsertTable
from tests.support import (
    assert_matches_sql,
    to_multiset,
    column,
    create_df,
    get_physical_plan,
)

LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
}


def largest_task_share(df):
    partition_counts = to_multiset(
        row[:1] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_counts.values()) / partition_counts.total()


@pytest.mark.parametrize("seed", range(3))
def test_skew_safe_window_matches_native_window(spark, many_tasks, seed):
    rng = random.Random(seed)
    keys = [None] * 10 + ["hot"] * 20 + list("abcdefghijklmnopqrst")
    df = create_df(
        spark,
        "key string, coarse int, fine int, amount int, note string",
        [
            (rng.choice(keys), rng.choice([None, 1, 2]), n)
            + (rng.randint(-9, 9), rng.choice([None, str(n)]))
            for n in range(400)
        ],
    )
    result_df = SkewSafeWindow(
        ["key"],
        ["coarse", "fine"],
        running_sums={"total": col("amount")},
        next_values={"next_note": col("note")},
        previous_values={"previous_note": col("note")},
    ).over(df)
    window = Window.partitionBy("key").orderBy(asc_nulls_last("coarse"), "fine")
    expected_cols = (
        expr.over(window) for expr in (F.sum("amount"), lead("note"), lag("note"))
    )
    assert to_multiset(result_df) == to_multiset(df.select("*", *expected_cols))


def test_skew_safe_window_splits_single_key_across_partitions(spark, many_tasks):
    df = spark.range(6000).withColumn("key", lit("hot"))
    numbered_df = SkewSafeWindow(["key"], ["id"], running_sums={"place": lit(1)}).over(
        df
    )
    assert set(column(numbered_df, col("place") - col("id"))) == {1}
    assert largest_task_share(numbered_df) < 0.4


@pytest.fixture
def half_in_one_key(spark):
    skewed_key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    return spark.range(0, 40_000, numPartitions=8).withColumn("trip_id", skewed_key)


def test_join_to_aggregate_splits_hot_key(spark, many_tasks, half_in_one_key):
    with overridden(spark, LOW_SKEW_THRESHOLD_CONF):
        ids_df = half_in_one_key.groupBy("trip_id").agg(
            (count("*") > 1).alias("shared")
        )
        flagged_df = null_safe_join(half_in_one_key, ids_df, ["trip_id"])
        assert sum(row.shared for row in flagged_df.collect()) == 20_000
        assert "skew=true" in get_physical_plan(flagged_df)
        assert largest_task_share(flagged_df) < 0.15


def test_duplicate_id_flag_keeps_partitions_balanced(many_tasks, half_in_one_key):
    flagged_df = quality.with_duplicate_id_flag(half_in_one_key, "trip_id", "shared")
    assert sum(row.shared for row in flagged_df.collect()) == 20_000
    assert largest_task_share(flagged_df) < 0.15


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10, True), (9, False)])
def test_broadcast_respects_row_limit(spark, many_tasks, limit, is_broadcast):
    joined_df = spark.range(100).join(broadcast_if_small(spark.range(10), limit), "id")
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 10


@pytest.mark.parametrize("page_size", [1, 4])
def test_pages_respect_page_size_and_reassemble_into_full_document(
    spark, many_tasks, awkward_data, page_size
):
    trips_df = read_table(spark, awkward_data, "trips").union(
        create_df(spark, "trips", [{}] * 150)
    )
    field_mapping = nesting.TRIP_WITH_RIDER
    pages_df = nesting.nest_with_pagination(trips_df, field_mapping, page_size).orderBy(
        *nesting.STATION_DAY, "page"
    )
    reassembled = []
    for key, pages in groupby(pages_df.collect(), lambda page: page[:2]):
        pages = list(pages)
        assert [page.page for page in pages] == list(range(len(pages)))
        assert all(page.trip_count == len(page.trips) <= page_size for page in pages)
        trips = [trip for page in pages for trip in page.trips]
        reassembled.append((*key, len(trips), trips))
    assert to_multiset(reassembled) == to_multiset(
        nesting.nest_by_station_day(trips_df, field_mapping)
    )


@pytest.mark.parametrize(
    "name",
    [
        "bike_relocations",
        "trip_versions",
        "usage_thresholds",
        "duplicate_files",
        "net_changes",
    ],
)
def test_job_matches_reference_sql_when_keys_span_partitions(
    spark, many_tasks, awkward_data, name
):
    job = discover_jobs()[name]
    assert_matches_sql(job(spark, awkward_data), get_reference_sql(job), awkward_data)


def test_upsert_table_lookup_splits_hot_key(
    spark, many_tasks, half_in_one_key, tmp_path
):
    with overridden(spark, LOW_SKEW_THRESHOLD_CONF):
        table = UpsertTable(spark, str(tmp_path), half_in_one_key.schema, ["trip_id"])
        table.seed(half_in_one_key)
        table.upsert(half_in_one_key.filter("trip_id = 1"))
        matched_df = table.read(only=spark.range(4).toDF("trip_id"))
        assert len(matched_df.collect()) == 20_002
        assert "skew=true" in get_physical_plan(matched_df)
        assert largest_task_share(matched_df) < 0.4


def test_per_trip_documents_for_hot_station_day_span_partitions(spark, many_tasks):
    trips_df = create_df(spark, "trips", [{"start_station_id": "448"}] * 100)
    documents_df = nesting.build_day_document_per_trip(
        trips_df, nesting.TRIP_COMPACT, "station"
    )
    assert documents_df.count() == 100
    assert largest_task_share(documents_df) < 0.4


def test_path_join_splits_hub_node_across_partitions(spark, many_tasks, monkeypatch):
    monkeypatch.setattr(paths, "PAIRS_PER_TASK", 100)
    spokes = [str(n) for n in range(100)]
    rows = [
        *((spoke, "hub", 1) for spoke in spokes),
        *(("hub", f"x{n}", 1) for n in spokes),
    ]
    edges_df = create_df(
        spark, "source string, target string, cost bigint", [*rows, ("x0", "end", 1)]
    )
    pairs_df = paths._join_paths(edges_df, edges_df)
    expected = [(spoke, f"x{n}", 2) for spoke in spokes for n in spokes] + [
        ("hub", "end", 2)
    ]
    assert to_multiset(pairs_df) == to_multiset(expected)
    assert largest_task_share(pairs_df) < 0.25
