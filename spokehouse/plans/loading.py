"""Jobs that inspect and load staged CSV files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spokehouse.csv_format import CONTACT_CSV, TRIP_CSV, CsvFormat
from spokehouse.operators import lines, validation
from spokehouse.plans.sql_parts import (
    VALIDATED_TRIP_RECORDS,
    CONTACT_SELECT_LIST,
    CONTACT_RECORDS,
    LOADABLE_TRIP_RECORDS,
    MONTH,
    SUMMARY_MEASURES,
    TRIP_SELECT_LIST,
    TRIP_RECORDS,
)
from spokehouse.sources import catalog
from spokehouse.sources.datasets import read_table
from spokehouse.sources.stage import uploaded_file_id
from spokehouse.streaming.ingest import BulkLoad, LandingIngest
from spokehouse.streaming.replay import FileReplay
from spokehouse.streaming.reports import load_and_report
from spokehouse.workspace import create_scratch_database, new_scratch_path

# Maps each stage to its raw lines table and CSV format.
_STAGES = {
    "trips": ("trip_lines", TRIP_CSV),
    "contacts": ("contact_lines", CONTACT_CSV),
}
_ALL_LINES = """(SELECT 'trips' AS stage, * FROM trip_lines
                 UNION ALL SELECT 'contacts', * FROM contact_lines)"""


def list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in both stages with their size in bytes and upload time.

    Sizes are read from the file system. Invalid, header-only and duplicate files are included,
    so that everything pending can be inspected before loading.
    """

    def list_stage_files(stage: str, table: str, csv_format: CsvFormat) -> DataFrame:
        raw_lines = read_table(spark, data_dir, table)
        files = FileReplay(raw_lines, csv_format).deliver_all().files()
        return (
            files.withColumn("file_id", uploaded_file_id())
            .join(lines.get_file_arrival_times(raw_lines), "file_id")
            .select(lit(stage), "file_id", "size_bytes", "arrival")
            .toDF("stage", "file_id", "size_bytes", "last_modified")
        )

    return reduce(
        DataFrame.union,
        (list_stage_files(stage, *config) for stage, config in _STAGES.items()),
    )


LIST_FILES_SQL = f"""
    SELECT stage, file_id, CAST(sum(strlen(line) + 1) AS BIGINT) AS size_bytes,
           max(arrived_at) AS last_modified
    FROM {_ALL_LINES} GROUP BY ALL"""


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were re-uploaded under another id and would load duplicate rows.

    Each file is mapped to the earliest file with identical content, which may be itself. Files are
    only compared within the same stage.
    """
    stage_dfs = (
        read_table(spark, data_dir, table).withColumn("stage", lit(stage))
        for stage, (table, _) in _STAGES.items()
    )
    return lines.duplicate_files(reduce(DataFrame.union, stage_dfs), scope=("stage",))


DUPLICATE_FILES_SQL = f"""
    SELECT stage, file_id,
           first_value(file_id) OVER (PARTITION BY stage, content ORDER BY arrival, file_id)
               AS original_file_id,
           original_file_id <> file_id AS is_copy
    FROM (SELECT stage, file_id, max(arrived_at) AS arrival,
                 string_agg(line || chr(10), '' ORDER BY line_no) AS content
          FROM {_ALL_LINES} GROUP BY ALL)"""


def csv_ragged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged trip files as strings, padding short records and truncating long ones.

    No values are cast, so the result shows the raw source data, including misplaced header rows.
    """
    return _read_staged_records(read_table(spark, data_dir, "trip_lines"), TRIP_CSV)


CSV_RAGGED_ROWS_SQL = f"SELECT file_id, {TRIP_SELECT_LIST} FROM {TRIP_RECORDS}"


def staged_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged sign-up files without their header lines."""
    return _read_staged_records(
        read_table(spark, data_dir, "contact_lines"), CONTACT_CSV
    )


STAGED_SIGNUPS_SQL = f"SELECT file_id, {CONTACT_SELECT_LIST} FROM {CONTACT_RECORDS}"


def staged_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid lines in the staged trip files with their physical line numbers."""
    stage = FileReplay(
        read_table(spark, data_dir, "trip_lines"), TRIP_CSV
    ).deliver_all()
    return validation.bad_lines(validation.validate_lines(stage.lines(), TRIP_CSV))


STAGED_BAD_LINES_SQL = f"""
    SELECT file_id, place AS line_no, error_column, line AS raw_line
    FROM {VALIDATED_TRIP_RECORDS}
    JOIN (SELECT file_id, line_no, rank() OVER (PARTITION BY file_id ORDER BY line_no) AS place
          FROM trip_lines) USING (file_id, line_no)
    WHERE error_column IS NOT NULL"""


def trips_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip files into a typed table, skipping invalid files; the load is idempotent.

    An unparseable number or timestamp usually means that the upstream export is broken, so the
    whole file is rejected. Valid files are loaded in full, without deduplication.
    """
    load = _create_trip_bulk_load(spark, data_dir)
    load.run()
    load.run()
    return spark.table(load.table_name).select(*TRIP_CSV.schema.names)


TRIPS_BULK_LOAD_SQL = f"SELECT {TRIP_SELECT_LIST} FROM {LOADABLE_TRIP_RECORDS}"


def bulk_load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip files and return the log of which files were loaded or skipped."""
    load = _create_trip_bulk_load(spark, data_dir)
    load.run()
    file_id = uploaded_file_id().alias("file_id")
    return load.outcomes.read().select(
        file_id, "status", "rows_parsed", "rows_loaded", "bad_lines"
    )


_FILE_OUTCOME = """
    file_id, if(count(error_column) = 0, 'LOADED', 'SKIPPED') AS status,
    count(line_no) AS rows_parsed, if(count(error_column) = 0, count(line_no), 0) AS rows_loaded,
    count(error_column) AS bad_lines"""
_EVERY_FILE = f"""
    (SELECT DISTINCT file_id FROM trip_lines) LEFT JOIN {VALIDATED_TRIP_RECORDS} USING (file_id)"""
BULK_LOAD_OUTCOMES_SQL = f"SELECT {_FILE_OUTCOME} FROM {_EVERY_FILE} GROUP BY file_id"


def load_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load, reporting each trip file's status and the location of its first error.

    Line numbers and column names help the producer fix the file. A file with only blank lines is
    reported as loaded with zero rows.
    """
    return validation.build_file_report(
        read_table(spark, data_dir, "trip_lines"), TRIP_CSV
    )


LOAD_FILE_REPORT_SQL = f"""
    SELECT {_FILE_OUTCOME},
           min(line_no) FILTER (error_column IS NOT NULL) AS first_error_line,
           arg_min(error_column, line_no) FILTER (error_column IS NOT NULL) AS first_error_column
    FROM {_EVERY_FILE} GROUP BY file_id"""


def load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid trip lines, even from files with errors, and quarantine the invalid lines.

    This is the lenient alternative to skipping whole files. The result is the union of both tables:
    typed values for valid lines, and the failing column and raw text for rejected lines.
    """
    database = create_scratch_database(spark, "quarantine")
    validated = validation.validate_and_materialize(
        read_table(spark, data_dir, "trip_lines"), TRIP_CSV
    )
    valid = validation.get_valid_records(validated, TRIP_CSV)
    rejected = validation.bad_lines(validated)
    trips_table = f"{database}.trips"
    quarantine_table = f"{database}.quarantine"
    for table, df in ((trips_table, valid), (quarantine_table, rejected)):
        catalog.create_table_like(table, df)
        catalog.insert_into(table, df)
    return spark.table(trips_table).unionByName(
        spark.table(quarantine_table), allowMissingColumns=True
    )


LOAD_QUARANTINE_SQL = f"""
    WITH checked AS {VALIDATED_TRIP_RECORDS}
    SELECT file_id, line_no, {TRIP_SELECT_LIST} FROM checked WHERE error_column IS NULL
    UNION ALL BY NAME
    SELECT file_id, line_no, error_column, line AS raw_line
    FROM checked WHERE error_column IS NOT NULL"""


def raw_trips_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming trip files to a landing table as strings, so invalid files are retained."""
    replay = FileReplay(read_table(spark, data_dir, "trip_lines"), TRIP_CSV)
    table = f"{create_scratch_database(spark, 'landing')}.raw_trips"
    replay.feed(LandingIngest(replay.stage, new_scratch_path(spark, "landing"), table))
    return spark.table(table)


RAW_TRIPS_INGEST_SQL = f"SELECT {TRIP_SELECT_LIST} FROM {TRIP_RECORDS}"


def stage_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process incoming trip files end to end into the summary view, fact table and load log.

    The files arrive in two batches, and the scheduler entry point runs after each. Returns the
    summary view.
    """
    replay = FileReplay(read_table(spark, data_dir, "trip_lines"), TRIP_CSV)
    output_path = new_scratch_path(spark, "reports")
    database = create_scratch_database(spark, "reports")
    for _ in replay.deliveries():
        summary = load_and_report(
            spark, replay.stage.path, output_path, database, replay.stage.format
        )
    return summary


STAGE_TO_REPORTS_SQL = f"""
    SELECT {MONTH} AS ride_month, {SUMMARY_MEASURES} FROM {LOADABLE_TRIP_RECORDS} GROUP BY ALL"""


def _read_staged_records(raw_lines: DataFrame, csv_format: CsvFormat) -> DataFrame:
    records = FileReplay(raw_lines, csv_format).deliver_all().read()
    return records.select(uploaded_file_id().alias("file_id"), *csv_format.schema.names)


def _create_trip_bulk_load(spark: SparkSession, data_dir: str) -> BulkLoad:
    stage = FileReplay(
        read_table(spark, data_dir, "trip_lines"), TRIP_CSV
    ).deliver_all()
    return BulkLoad(
        stage,
        new_scratch_path(spark, "bulk-load"),
        f"{create_scratch_database(spark, 'load')}.trips",
    )
