"""Tests for stages, CSV dialect options and loading files from disk."""

import gzip
import os
import random
import shutil
import time
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, substring_index

from spokehouse import folders
from spokehouse.csv_format import CONTACT_CSV, TRIP_CSV
from spokehouse.operators.lines import duplicate_files, split_fields
from spokehouse.operators.validation import validate_lines, build_file_report
from spokehouse.session import overridden
from spokehouse.sources.stage import Stage, uploaded_file_id
from spokehouse.streaming.contacts import StagedContactUpsertJob
from spokehouse.streaming.ingest import (
    BulkLoad,
    IngestLedger,
    LandingIngest,
    summarize_backlog,
)
from spokehouse.streaming.reports import load_and_report
from spokehouse.workspace import create_scratch_database
from tests.awkward_tables import to_csv_line
from tests.support import parse_timestamp, to_multiset, column, create_df


def create_trip_lines_df(spark, files):
    rows = [
        (file_id, line_no, parse_timestamp("2024-01-01"), line)
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return create_df(spark, "trip_lines", rows)


@pytest.fixture
def stage_folder(tmp_path):
    folder = tmp_path / "the stage"
    folder.mkdir()
    return folder


def make_bulk_load(spark, stage_folder, csv_format=TRIP_CSV, **options):
    stage = Stage(spark, str(stage_folder), csv_format)
    table = f"{create_scratch_database(spark, 'test')}.trips"
    return BulkLoad(stage, str(stage_folder.parent / "load"), table, **options)


def test_random_text_round_trips_through_stage_read_and_split_fields(
    spark, stage_folder
):
    rng, alphabet = random.Random(1), "a,\"\\ \t#'é😀\x00\ufeff\uffff"
    records = [
        [
            str(n),
            *("".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(5)),
        ]
        for n in range(3000)
    ]
    lines_df = create_trip_lines_df(
        spark, {1: ["header", *(to_csv_line(r, rng.randrange(2)) for r in records)]}
    )
    stage = Stage(spark, str(stage_folder), CONTACT_CSV)
    stage.upload(lines_df)
    expected = to_multiset([value or None for value in record] for record in records)
    assert to_multiset(stage.read().drop("file")) == expected
    assert (
        to_multiset(
            split_fields(lines_df, CONTACT_CSV).select(*CONTACT_CSV.schema.names)
        )
        == expected
    )


def test_dialect_options_apply(spark, stage_folder):
    (stage_folder / "a.csv").write_bytes(b"1;'a;''b';NULL\r\n2;c\r\n")
    dialect = replace(
        CONTACT_CSV, delimiter=";", quote="'", null_marker="NULL", header_lines=0
    )
    records_df = Stage(spark, str(stage_folder), dialect).read()
    assert to_multiset(
        records_df.select("id", "first_name", "last_name")
    ) == to_multiset([("1", "a;'b", None), ("2", "c", None)])


def test_multi_line_option_allows_quoted_line_breaks(spark, stage_folder):
    (stage_folder / "a.csv").write_text('id,first_name\n1,"two\nlines"\n')
    stage = Stage(spark, str(stage_folder), replace(CONTACT_CSV, multi_line=True))
    assert column(stage.read(), "first_name") == ["two\nlines"]


def test_chunked_file_skips_header_once_and_reports_total_size(spark, stage_folder):
    lines = ["", "", "", " ", "header", *map(str, range(10))]
    stage = Stage(spark, str(stage_folder), CONTACT_CSV)
    stage.upload(create_trip_lines_df(spark, {-5: lines}), lines_per_piece=3)
    assert len(list(stage_folder.glob("*/file_id=-5/piece=*"))) == 4
    assert sorted(column(stage.read(), "id")) == lines[5:]
    size = sum(len(line) + 1 for line in lines)
    assert stage.files().select(uploaded_file_id(), "size_bytes").collect() == [
        (-5, size)
    ]


def test_line_numbers_are_preserved_across_input_partitions(
    spark, many_tasks, stage_folder
):
    lines = [f"line {n}" if n % 9 else "" for n in range(1, 601)]
    (stage_folder / "plain.csv").write_text("\n".join(lines))
    stage = Stage(spark, str(stage_folder), TRIP_CSV)
    stage.upload(create_trip_lines_df(spark, {1: lines}), lines_per_piece=50)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        actual_df = stage.lines().select(col("file_id") == 1, "line_no", "line")
        assert to_multiset(actual_df) == to_multiset(
            (is_uploaded, *numbered_line)
            for is_uploaded in (False, True)
            for numbered_line in enumerate(lines, 1)
        )


def test_invalid_line_in_one_chunk_skips_entire_file(spark, stage_folder):
    files = {1: ["1", "2", "3", "4", "bad"], 2: ["5", "6", "7"]}
    Stage(spark, str(stage_folder), TRIP_CSV).upload(
        create_trip_lines_df(spark, files), lines_per_piece=2
    )
    load = make_bulk_load(spark, stage_folder)
    load.run()
    assert sorted(column(spark.table(load.table_name), "trip_id")) == [5, 6, 7]


def test_plain_files_load_once_regardless_of_path_or_mtime(spark, stage_folder):
    (stage_folder / "good.csv").write_text("1\n2\n")
    (stage_folder / "bad.csv").write_text("3\n4,not a time\n")
    load = make_bulk_load(spark, stage_folder)
    load.run()
    assert sorted(column(spark.table(load.table_name), "trip_id")) == [1, 2]

    corrected_path = stage_folder / "2020" / "corrected.csv.gz"
    corrected_path.parent.mkdir()
    corrected_path.write_bytes(gzip.compress(b"3\n4\n"))
    os.utime(corrected_path, (10**9, 10**9))
    load.run()
    load.run()
    assert sorted(column(spark.table(load.table_name), "trip_id")) == [1, 2, 3, 4]
    file_name = substring_index("file", "/", -1)
    outcomes_df = load.outcomes.read().select(file_name, "status", "bad_lines")
    assert to_multiset(outcomes_df) == to_multiset(
        [
            ("good.csv", "LOADED", 0),
            ("bad.csv", "SKIPPED", 1),
            ("corrected.csv.gz", "LOADED", 0),
        ]
    )


def test_backlog_shrinks_as_files_are_ingested(spark, stage_folder, tmp_path):
    stage = Stage(spark, str(stage_folder), CONTACT_CSV)
    table = f"{create_scratch_database(spark, 'test')}.landing"
    ledger = IngestLedger(stage, LandingIngest(stage, str(tmp_path / "landing"), table))

    def get_backlog():
        return (
            summarize_backlog(ledger.files())
            .select("status", "file_count", "size_bytes")
            .collect()
        )

    (stage_folder / "header_only.csv").write_text("id\n")
    ledger.run()
    (stage_folder / "one.csv").write_text("id\n007\n")
    assert get_backlog() == [("loaded", 1, 3), ("pending", 1, 7)]
    assert spark.table(table).count() == 0
    ledger.run()
    assert get_backlog() == [("loaded", 2, 10), ("pending", 0, 0)]
    assert column(spark.table(table), "id") == ["007"]


def test_landing_table_ignores_orphan_files_from_failed_attempt(
    spark, stage_folder, tmp_path
):
    (stage_folder / "one.csv").write_text("id\n1\n")
    stage = Stage(spark, str(stage_folder), CONTACT_CSV)
    table = f"{create_scratch_database(spark, 'test')}.t"
    LandingIngest(stage, str(tmp_path / "landing"), table).run()
    part_file = next(tmp_path.glob("landing/rows/*.parquet"))
    shutil.copy(part_file, part_file.with_name("part-of-a-lost-task.parquet"))
    (tmp_path / "landing" / "checkpoint" / "commits" / "0").unlink()
    LandingIngest(stage, str(tmp_path / "landing"), table).run()
    assert column(spark.table(table), "id") == ["1"]


def test_reports_update_from_stage_and_ignore_runs_without_valid_rows(
    spark, stage_folder, tmp_path
):
    database = create_scratch_database(spark, "test")
    files = {
        "february.csv": "1,2024-02-01 08:00:00,,10\n2,2024-02-02 08:00:00,,21\n",
        "bad.csv": "x\n",
        "late.csv": "3,2024-01-05 08:00:00,,5\n4,2024-02-05 08:00:00,,\n",
    }
    for name, text in files.items():
        (stage_folder / name).write_text(text)
        summary_df = load_and_report(
            spark, str(stage_folder), str(tmp_path / "out"), database
        )
    january = parse_timestamp("2024-01-01")
    february = parse_timestamp("2024-02-01")
    assert summary_df.collect() == [(january, 5, 1, 0), (february, 31, 3, 0)]
    fact_df = spark.table(f"{database}.fact_rides").select(
        "month", "number_of_rides", "avg_duration"
    )
    assert to_multiset(fact_df) == to_multiset(
        [(february, 2, 16), (january, 1, 5), (february, 1, None)]
    )
    assert (
        column(spark.table(f"{database}.log_fact_rides"), "max_loaded_month")
        == [february] * 2
    )


def test_duplicate_files_require_same_lines_in_same_order(spark, many_tasks):
    lines = [str(n % 7) for n in range(500)]
    swapped_lines = [*lines[:-2], lines[-1], lines[-2]]
    files = {
        1: lines,
        2: swapped_lines,
        3: lines,
        4: lines + [""],
        5: ["a", "b"],
        6: ["ab"],
        7: ["a", "B"],
    }
    duplicates_df = duplicate_files(create_trip_lines_df(spark, files)).filter(
        "is_copy"
    )
    assert duplicates_df.select("file_id", "original_file_id").collect() == [(3, 1)]


@pytest.mark.parametrize("header_lines", [0, 1])
def test_stage_read_and_split_fields_agree_on_csv_edge_cases(
    spark, stage_folder, header_lines
):
    records = {
        "wide" + "," * 21_003: ("wide", None),
        '"wide, too",x' + ',""' * 21_003: ("wide, too", "x"),
        "a\uffffb,c": ("a\uffffb", "c"),
        "\ufeffmarked": ("\ufeffmarked", None),
        '"open,end': ('"open', "end"),
    }
    csv_format = replace(CONTACT_CSV, header_lines=header_lines)
    lines_df = create_trip_lines_df(spark, {1: ["\ufefffirst", *records]})
    stage = Stage(spark, str(stage_folder), csv_format)
    stage.upload(lines_df, lines_per_piece=1)
    expected = to_multiset([("first", None), *records.values()][header_lines:])
    assert to_multiset(stage.read().select("id", "first_name")) == expected
    assert (
        to_multiset(split_fields(lines_df, csv_format).select("id", "first_name"))
        == expected
    )


def test_load_ignores_in_progress_upload(spark, stage_folder, monkeypatch):
    load = make_bulk_load(spark, stage_folder)
    original_move = folders.move

    def load_then_move(*args):
        load.run()
        assert load.outcomes.read().isEmpty()
        original_move(*args)

    monkeypatch.setattr(folders, "move", load_then_move)
    lines_df = create_trip_lines_df(
        spark, {1: ["1", "2", "\ufeff3"], 2: ["4", "5", "6"], 3: ["", " "]}
    )
    Stage(spark, str(stage_folder), TRIP_CSV).upload(lines_df, lines_per_piece=2)
    load.run()
    report_columns = ["status", "rows_parsed", "rows_loaded", "bad_lines"]
    expected = to_multiset(
        [(1, "SKIPPED", 3, 0, 1), (2, "LOADED", 3, 3, 0), (3, "LOADED", 0, 0, 0)]
    )
    assert (
        to_multiset(load.outcomes.read().select(uploaded_file_id(), *report_columns))
        == expected
    )
    assert (
        to_multiset(
            build_file_report(lines_df, TRIP_CSV).select("file_id", *report_columns)
        )
        == expected
    )


def test_strict_load_audits_every_data_file_regardless_of_name(spark, stage_folder):
    valid_csv = 'header\n1,"a,b",,,,\n'
    names = ["_late 100%.csv", ".dot", "a [1]+{é}*?.csv"]
    files = {
        **dict.fromkeys(names, valid_csv),
        "empty.csv": "",
        "ragged.csv": valid_csv + "1,2\n,,,,,,\n3\n",
    }
    for name, text in {
        **files,
        "_SUCCESS": "",
        "half.csv._COPYING_": valid_csv,
    }.items():
        (stage_folder / name).write_text(text)
    (stage_folder / "_packed.csv.gz").write_bytes(gzip.compress(valid_csv.encode()))
    strict_format = replace(CONTACT_CSV, strict_columns=True)
    load = make_bulk_load(
        spark, stage_folder, strict_format, with_file=True, max_batch_bytes=60
    )
    load.run()
    load.run()
    (stage_folder / "new.csv").write_text(valid_csv)
    assert len(load.rows.batches()) == 2
    assert to_multiset(load.audit().drop("size_bytes")) == to_multiset(
        [(name, "LOADED", 1, 0, 0, 1) for name in [*names, "_packed.csv.gz"]]
        + [("empty.csv", "EMPTY", 0, 0, 0, 0), ("ragged.csv", "SKIPPED", 4, 2, 1, 0)]
        + [("new.csv", "PENDING", None, None, None, 0)]
    )
    validated_df = validate_lines(
        create_trip_lines_df(spark, {1: files["ragged.csv"].split()}), strict_format
    )
    errors = column(validated_df.orderBy("line_no"), "error_column")
    assert errors == [None, "(too few fields)", "(too many fields)", "(too few fields)"]


def test_running_load_picks_up_new_files(spark, stage_folder):
    load = make_bulk_load(spark, stage_folder)
    query = load.start(every="1 second")
    try:
        Stage(spark, str(stage_folder), TRIP_CSV).upload(
            create_trip_lines_df(spark, {1: ["7"]})
        )
        deadline = time.monotonic() + 120
        while not load.rows.batches() and time.monotonic() < deadline:
            query.awaitTermination(1)
    finally:
        query.stop()
    assert column(load.rows.read(), "trip_id") == [7]


def test_load_raises_when_file_manifest_is_missing(spark, stage_folder, tmp_path):
    (stage_folder / "one.csv").write_text("1\n")
    load = make_bulk_load(spark, stage_folder)
    load.run()
    (tmp_path / "load" / "files").rename(tmp_path / "mislaid")
    with pytest.raises(FileNotFoundError, match="restore it"):
        load.run()


def test_file_hidden_from_streaming_source_stays_pending(spark, stage_folder, tmp_path):
    (stage_folder / "_late.csv").write_text("id\n1\n")
    stage = Stage(spark, str(stage_folder), CONTACT_CSV)
    table = f"{create_scratch_database(spark, 'test')}.t"
    ledger = IngestLedger(stage, LandingIngest(stage, str(tmp_path / "landing"), table))
    ledger.run()
    assert column(ledger.files(), "status") == ["pending"]


def test_staged_contact_upsert_keeps_latest_record_per_id(
    spark, stage_folder, tmp_path
):
    job = StagedContactUpsertJob(
        Stage(spark, str(stage_folder), CONTACT_CSV), str(tmp_path / "job")
    )
    files_by_mtime = {
        2 * 10**9: "id\n1,early\n1,late\n,nobody\n",
        10**9: "id\n1,old\n2,only\n",
    }
    for mtime, text in files_by_mtime.items():
        (stage_folder / f"{mtime}.csv").write_text(text)
        os.utime(stage_folder / f"{mtime}.csv", (mtime, mtime))
        job.run()
    assert to_multiset(job.read().select("id", "first_name")) == to_multiset(
        [("1", "late"), ("2", "only")]
    )
