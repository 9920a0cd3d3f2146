"""Tests for catalog tables, Parquet import and export, and tables written by restartable jobs."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from spokehouse import folders
from spokehouse.csv_format import TRIP_CSV
from spokehouse.plans.corrections import STAGE_UPSERT_SQL, TRIPS_MERGE_CHANGES_SQL
from spokehouse.schemas import NUMBER, TEXT, columns
from spokehouse.session import overridden
from spokehouse.sources import catalog, parquet_files
from spokehouse.sources.batch_table import BatchTable
from spokehouse.sources.datasets import read_table
from spokehouse.sources.merge_targets import ChangeFeedTarget, StagedFileTarget
from spokehouse.sources.monthly_export import export_by_month, refresh_export
from spokehouse.sources.partitioning import Partitioning
from spokehouse.sources.table_tracker import TableTracker
from spokehouse.sources.tracked_table import TrackedTable
from spokehouse.sources.upsert_table import UpsertTable
from spokehouse.workspace import create_scratch_database
from tests.support import (
    assert_matches_sql,
    parse_timestamp,
    to_multiset,
    column,
    create_df,
)

ID_NOTE_SCHEMA = columns(id=NUMBER, note=TEXT)


@pytest.fixture
def table(spark):
    table_name = f"{create_scratch_database(spark, 'test')}.Pairs"
    catalog.create_table(spark, table_name, ID_NOTE_SCHEMA)
    return table_name


def create_id_note_df(spark, *rows):
    return create_df(spark, "id bigint, note string", rows)


def test_insert_matches_columns_by_position_and_rounds_values(spark, table):
    catalog.insert_into(
        table, create_df(spark, "note decimal(9,2), id int", [(Decimal("10.50"), 7)])
    )
    catalog.insert_into(
        table, create_df(spark, "text string", [("-1.5",)]), columns=["id"]
    )
    assert to_multiset(spark.table(table)) == to_multiset([(11, "7"), (-2, None)])


def test_insert_rejects_incompatible_data_without_partial_writes(spark, table):
    with pytest.raises(ValueError, match="Expected 2 columns"):
        catalog.insert_into(table, spark.range(1))
    with pytest.raises(PySparkException, match="Cannot store as bigint: seven"):
        catalog.insert_into(
            table, create_df(spark, "a string, b string", [("1", ""), ("seven", "")])
        )
    assert spark.table(table).count() == 0


def test_create_table_replaces_existing_table(spark, table):
    catalog.create_table_as(table, spark.range(300))
    assert len(set(column(catalog.preview(spark, table), "id"))) == 100
    catalog.create_table(spark, table, ID_NOTE_SCHEMA)
    assert (spark.table(table).schema, spark.table(table).count()) == (
        ID_NOTE_SCHEMA,
        0,
    )


def test_register_external_table_rejects_conflicting_location(spark, tmp_path):
    table_name = f"{create_scratch_database(spark, 'test')}.pairs"
    location = str(tmp_path / "it's 100% é")
    create_id_note_df(spark, (1, "a")).write.parquet(location)
    for _ in range(2):
        catalog.register_external_table(spark, table_name, location, ID_NOTE_SCHEMA)
    with pytest.raises(ValueError, match="is not stored in"):
        catalog.register_external_table(
            spark, table_name, str(tmp_path / "other"), ID_NOTE_SCHEMA
        )
    assert spark.table(table_name).collect() == [(1, "a")]


def test_export_parquet_overwrites_directory_and_returns_row_count(
    spark, table, tmp_path
):
    assert (
        parquet_files.export_parquet(
            create_id_note_df(spark, (1, "old"), (2, "old")), str(tmp_path)
        )
        == 2
    )
    assert (
        parquet_files.export_parquet(create_id_note_df(spark, (3, "")), str(tmp_path))
        == 1
    )
    parquet_files.load_into_table(spark, table, str(tmp_path))
    assert spark.table(table).collect() == [(3, "")]


def test_parquet_field_names_are_case_sensitive(spark, table, tmp_path):
    with overridden(spark, {"spark.sql.caseSensitive": "true"}):
        mixed_case_df = create_df(
            spark, "ID string, NOTE string, note string", [("1", "upper", "lower")]
        )
        mixed_case_df.write.parquet(str(tmp_path / "a"))
    create_df(spark, "ID string, note string", [("2", "lower")]).write.parquet(
        str(tmp_path / "b")
    )
    parquet_files.load_into_table(spark, table, str(tmp_path))
    assert to_multiset(spark.table(table)) == to_multiset([(1, "upper"), (2, None)])
    schema_df = parquet_files.infer_schema(spark, str(tmp_path))
    assert column(schema_df, "column_name") == ["ID", "NOTE", "note"]
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_refresh_export_rewrites_only_affected_partitions(spark, tmp_path):
    def create_trips_df(*start_times):
        return create_df(
            spark,
            "trips",
            [{"starttime": time and parse_timestamp(time)} for time in start_times],
        )

    def get_files_by_partition():
        return {path.parent.name: path for path in tmp_path.glob("*/*.parquet")}

    old_df = create_trips_df("2023-11-30", "2023-12-31", "2024-01-01", None)
    new_df = create_trips_df("2023-11-01", "2024-01-31 23:59:59", None)
    export_by_month(old_df, str(tmp_path))
    files_before = get_files_by_partition()
    for _ in range(2):
        refresh_export(old_df.union(new_df), new_df, str(tmp_path))
        assert to_multiset(
            spark.read.parquet(str(tmp_path)).drop("month_key")
        ) == to_multiset(old_df.union(new_df))
    unchanged_partitions = [
        month
        for month, path in get_files_by_partition().items()
        if files_before[month] == path
    ]
    assert unchanged_partitions == ["month_key=202312"]


def test_batch_table_ignores_duplicate_and_uncommitted_batches(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), ID_NOTE_SCHEMA)
    batch_table.write(create_id_note_df(spark, (1, "first")), 0)
    batch_table.write(create_id_note_df(spark, (1, "again")), 0)
    batch_table.write(create_id_note_df(spark, (2, "cut short")), 1)
    (tmp_path / "batch_id=1" / "_SUCCESS").unlink()
    assert batch_table.read().collect() == [(1, "first")]
    batch_table.write(
        create_id_note_df(spark, (2, "retried")), batch_table.next_batch_id()
    )
    assert to_multiset(batch_table.read()) == to_multiset(
        [(1, "first"), (2, "retried")]
    )
    assert batch_table.latest(before=1).collect() == [(1, "first")]


def test_upserts_respect_versions_across_compactions(spark, tmp_path):
    notes = UpsertTable(
        spark, str(tmp_path), ID_NOTE_SCHEMA, ["id"], version=["note"], compact_after=2
    )
    notes.seed(create_id_note_df(spark, (1, None), (1, None), (2, None), (2, None)))
    notes.upsert(create_id_note_df(spark, (1, "v5"), (None, "v1")))
    notes.upsert(create_id_note_df(spark, (3, "v1")))
    assert (tmp_path / "snapshots" / "batch_id=1").exists()
    notes.upsert(create_id_note_df(spark, (1, "v4"), (None, "v2")))
    assert to_multiset(notes.read()) == to_multiset(
        [(1, "v5"), (2, None), (2, None), (3, "v1"), (None, "v2")]
    )
    assert notes.read(
        before=1, only=create_id_note_df(spark, (None, ""), (3, ""))
    ).collect() == [(None, "v1")]
    assert notes.superseded_folders() == []
    notes.compact()
    superseded_paths = [
        Path(folder).relative_to(tmp_path) for folder in notes.superseded_folders()
    ]
    assert list(map(str, superseded_paths)) == [
        "snapshots/batch_id=-1",
        "upserts/batch_id=0",
        "upserts/batch_id=1",
    ]


def test_key_lookup_prunes_month_partitions(spark, tmp_path):
    def create_counts_df(*rows):
        return create_df(spark, "day timestamp_ntz, trips bigint", rows)

    partitioning = Partitioning.by_month("day")
    daily_counts = UpsertTable(
        spark,
        str(tmp_path),
        create_counts_df().schema,
        ["day"],
        partitioning=partitioning,
    )
    daily_counts.upsert(
        create_counts_df(
            (parse_timestamp("2024-01-05"), 1),
            (parse_timestamp("2024-02-05"), 2),
            (None, 3),
        )
    )
    # Corrupt the January partition so that any attempt to read it fails.
    next(tmp_path.glob("upserts/*/month_key=202401/*.parquet")).write_text(
        "not Parquet"
    )
    lookup_df = create_counts_df((parse_timestamp("2024-02-05"), 0), (None, 0))
    assert to_multiset(daily_counts.read(only=lookup_df)) == to_multiset(
        [(parse_timestamp("2024-02-05"), 2), (None, 3)]
    )


def test_tracked_table_skips_duplicate_loads_and_rejects_out_of_order_loads(
    spark, tmp_path
):
    tracked_table = TrackedTable(spark, str(tmp_path), ID_NOTE_SCHEMA)
    tracked_table.append(create_id_note_df(spark, (1, "a")), load_no=5)
    tracked_table.append(create_id_note_df(spark, (1, "sent again")), load_no=5)
    assert tracked_table.append(create_id_note_df(spark, (2, "b"))) == 6
    with pytest.raises(ValueError, match="cannot follow"):
        tracked_table.append(create_id_note_df(spark, (3, "c")), load_no=4)
    assert to_multiset(tracked_table.read()) == to_multiset([(1, "a", 5), (2, "b", 6)])
    assert tracked_table.changes_after(5).collect() == [(2, "b", "INSERT", False)]


def test_change_feed_merge_is_idempotent_and_order_independent(
    spark, awkward_data, tmp_path
):
    trips_df = read_table(spark, awkward_data, "trips")
    changes_df = read_table(spark, awkward_data, "trip_changes")
    for predicate in ("change_id >= 5e11", "change_id < 5e11", "change_id < 7e11"):
        target = ChangeFeedTarget(trips_df, str(tmp_path), "trip_id")
        target.table.compact()
        target.merge(changes_df.filter(predicate))
    assert_matches_sql(target.read(), TRIPS_MERGE_CHANGES_SQL, awkward_data)


def test_staged_file_merge_is_idempotent_and_order_independent(
    spark, awkward_data, tmp_path
):
    lines_df = read_table(spark, awkward_data, "trip_lines")
    target = StagedFileTarget(
        read_table(spark, awkward_data, "trips"), str(tmp_path), "trip_id"
    )
    for predicate in ("file_id > 0", "file_id <= 0", "file_id = 1"):
        target.merge(lines_df.filter(predicate), TRIP_CSV)
    expected_sql = f"SELECT * EXCLUDE (origin) FROM ({STAGE_UPSERT_SQL})"
    assert_matches_sql(target.read().drop("origin"), expected_sql, awkward_data)


def test_unaffected_partitions_are_not_read_or_rewritten(spark, tmp_path):
    partitioning = Partitioning.by_id_range("id", width=10)
    notes = UpsertTable(
        spark,
        str(tmp_path),
        ID_NOTE_SCHEMA,
        ["id"],
        compact_after=2,
        partitioning=partitioning,
    )
    notes.seed(
        create_id_note_df(
            spark, (1, "seed"), (11, "seed"), (12, "seed"), (21, "seed"), (None, "seed")
        )
    )
    unaffected_files = {
        path: path.read_bytes()
        for id_range in (-1, 0)
        for path in tmp_path.glob(f"snapshots/*/id_range={id_range}/*.parquet")
    }
    for path in unaffected_files:
        # Corrupt the file so that any attempt to read it fails.
        path.write_text("not Parquet")
    notes.upsert(create_id_note_df(spark, (11, "v0"), (21, "v0")))
    for version in ("v1", "v2", "v3"):
        notes.upsert(create_id_note_df(spark, (11, version)))
    lookup_df = create_id_note_df(spark, (11, ""), (12, ""))
    assert to_multiset(notes.read(only=lookup_df)) == to_multiset(
        [(11, "v3"), (12, "seed")]
    )
    compacted_partitions = {
        path.name for path in tmp_path.glob("snapshots/batch_id=[0-9]/id_range=*")
    }
    assert (len(unaffected_files), compacted_partitions) == (2, {"id_range=1"})

    for path, content in unaffected_files.items():
        path.write_bytes(content)
    for index, folder in enumerate(notes.superseded_folders()):
        Path(folder).rename(tmp_path / f"expired-{index}")
    assert index == 2
    assert to_multiset(notes.read()) == to_multiset(
        [(1, "seed"), (11, "v3"), (12, "seed"), (21, "v0"), (None, "seed")]
    )


def test_parquet_load_reports_schema_conflicts_and_loads_each_file_once(
    spark, table, tmp_path
):
    rows_by_schema = {
        "ID string": [("1",)],
        "NOTE string, ID bigint": [("b", 2)],
        "ID double": [(2.5,)],
    }
    for schema, rows in rows_by_schema.items():
        create_df(spark, schema, rows).write.mode("append").parquet(
            str(tmp_path / "in box")
        )
    input_dir = str(tmp_path / "in box")
    id_types = ["bigint", "double", "string"]
    schema_df = parquet_files.infer_schema(spark, input_dir).select(
        "column_name", "type"
    )
    assert schema_df.collect() == [("NOTE", "string"), ("ID", " | ".join(id_types))]
    assert parquet_files.load_into_table(spark, table, input_dir) == {"ID": id_types}
    assert parquet_files.load_into_table(spark, table, input_dir) == {}
    assert to_multiset(spark.table(table)) == to_multiset(
        [(1, None), (2, "b"), (3, None)]
    )
    catalog.truncate_table(spark, table)
    parquet_files.load_into_table(spark, table, input_dir)
    assert spark.table(table).count() == 3


def test_retrying_interrupted_parquet_load_does_not_duplicate_rows(
    spark, table, tmp_path, monkeypatch
):
    parquet_files.export_parquet(spark.range(0, 30, numPartitions=3), str(tmp_path))
    original_move = folders.move

    def move_then_fail(*args):
        assert spark.conf.get("spark.sql.caseSensitive") == "false"
        original_move(*args)
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(folders, "move", move_then_fail)
        parquet_files.load_into_table(spark, table, str(tmp_path))
    parquet_files.load_into_table(spark, table, str(tmp_path))
    assert sorted(column(spark.table(table), "id")) == list(range(30))


def test_trackers_consume_table_inserts_independently(spark, table, tmp_path):
    def create_tracker(name):
        return TableTracker(spark, table, str(tmp_path / name))

    def fail_batch(batch_df, batch_id):
        raise RuntimeError("made-up crash")

    spark.sql(f"INSERT INTO {table} VALUES (1, 'a')")
    assert (
        create_tracker("quick").pending().isEmpty()
        and create_tracker("slow").pending().isEmpty()
    )
    spark.sql(f"INSERT INTO {table} VALUES (1, 'a')")
    with pytest.raises(RuntimeError):
        create_tracker("quick").consume(fail_batch)
    catalog.insert_into(table, create_id_note_df(spark, (2, "b")))
    assert to_multiset(create_tracker("quick").pending()) == to_multiset(
        [(1, "a"), (2, "b")]
    )
    batches = []
    for _ in range(2):
        create_tracker("quick").consume(
            lambda batch_df, batch_id: batches.append((batch_id, batch_df.collect()))
        )
    assert batches == [(0, [(1, "a")]), (1, [(2, "b")])]
    assert to_multiset(create_tracker("slow").pending()) == to_multiset(
        [(1, "a"), (2, "b")]
    )
    assert spark.table(table).count() == 3
