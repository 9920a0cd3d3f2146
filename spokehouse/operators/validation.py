"""Parse text records into typed rows and report validation errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
)
from pyspark.sql.types import StructType

from spokehouse.csv_format import CsvFormat
from spokehouse.functions.conversions import parse_as
from spokehouse.functions.csv_fields import COUNT_ERROR
from spokehouse.operators.keyed import null_safe_join
from spokehouse.operators.lines import split_fields
from spokehouse.schemas import TEXT
from spokehouse.workspace import materialize

LOADED = "LOADED"
SKIPPED = "SKIPPED"


def convert_fields(records: DataFrame, schema: StructType) -> DataFrame:
    """Convert string columns to the types in ``schema`` and add ``error_column``.

    ``error_column`` names the first column with a non-null value that fails to parse, and is null
    for valid records. A ``COUNT_ERROR`` takes precedence. Other columns pass through unchanged.
    """
    target_types = {
        field.name: field.dataType for field in schema if field.dataType != TEXT
    }
    parsed = records.withColumns(
        {
            f"_parsed_{name}": parse_as(col(name), data_type)
            for name, data_type in target_types.items()
        }
    )
    parse_errors = (
        when(isnotnull(name) & isnull(f"_parsed_{name}"), name) for name in target_types
    )
    field_count_errors = [COUNT_ERROR] if COUNT_ERROR in records.columns else []
    return parsed.select(
        *(
            col(f"_parsed_{name}").alias(name) if name in target_types else name
            for name in records.columns
        ),
        coalesce(*field_count_errors, *parse_errors, lit(None).cast(TEXT)).alias(
            "error_column"
        ),
    )


def validate_lines(lines: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Parse CSV lines into records with typed fields and an ``error_column``."""
    return convert_fields(split_fields(lines, csv_format), csv_format.schema)


def file_outcome_columns(rows_parsed: Column, error_count: Column) -> list[Column]:
    """Build a file's load status and count columns. A file with any invalid line is skipped."""
    return [
        when(error_count == 0, LOADED).otherwise(SKIPPED).alias("status"),
        rows_parsed.alias("rows_parsed"),
        when(error_count == 0, rows_parsed).otherwise(0).alias("rows_loaded"),
        error_count.alias("bad_lines"),
    ]


def build_file_report(lines: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Report the load status, row counts and first error of every file, including blank files."""
    error_line_no = when(isnotnull("error_column"), col("line_no"))
    # Pre-aggregate by file and error column so the large aggregation only has numeric aggregates.
    counts_by_error = (
        validate_lines(lines, csv_format)
        .groupBy("file_id", "error_column")
        .agg(count("*").alias("records"), F.min("line_no").alias("line_no"))
    )
    all_files = lines.select("file_id").distinct()
    return (
        counts_by_error.unionByName(all_files, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            *file_outcome_columns(
                coalesce(F.sum("records"), lit(0)),
                F.sum(when(isnotnull("error_column"), col("records")).otherwise(0)),
            ),
            F.min(error_line_no).alias("first_error_line"),
            min_by("error_column", error_line_no).alias("first_error_column"),
        )
    )


def drop_invalid_files(records: DataFrame) -> DataFrame:
    """Drop all records from files that contain a validation error."""
    invalid_files = (
        records.filter(isnotnull("error_column")).select("file_id").distinct()
    )
    return null_safe_join(records, invalid_files, ["file_id"], "left_anti").drop(
        "error_column"
    )


def get_valid_records(records: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Return the typed records that passed validation, even if their files contain errors."""
    valid_records = records.filter(isnull("error_column"))
    return valid_records.select("file_id", "line_no", *csv_format.schema.names)


def bad_lines(records: DataFrame, file_col: str = "file_id") -> DataFrame:
    """Return raw lines that failed validation, with file, line number and first failing column."""
    invalid_records = records.filter(isnotnull("error_column"))
    return invalid_records.select(
        file_col, "line_no", "error_column", col("line").alias("raw_line")
    )


def validate_and_materialize(lines: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Materialize ``validate_lines`` output for reuse. Only invalid records keep their ``line``."""
    raw_line = when(isnotnull("error_column"), col("line"))
    return materialize(
        validate_lines(lines, csv_format).withColumn("line", raw_line), "checked-lines"
    )
