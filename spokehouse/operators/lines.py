"""Process uploaded files stored as rows of ``file_id``, ``line_no``, ``arrived_at``, ``line``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    lit,
    percentile_approx,
    sha2,
    struct,
    substr,
    substring,
    unhex,
    when,
)

from spokehouse.csv_format import CsvFormat
from spokehouse.functions.columns import ColumnOrName, as_column
from spokehouse.functions.csv_fields import with_csv_fields
from spokehouse.operators.keyed import null_safe_join
from spokehouse.operators.sequences import SkewSafeWindow
from spokehouse.workspace import materialize

# Sort key that orders lines by arrival across all files.
ARRIVAL_ORDER = ("arrived_at", "file_id", "line_no")

# Digests are summed in lanes (chunks of hex digits), each narrow enough for an exact decimal sum.
_DIGEST_LANES = 4
_LANE_DIGITS = 15


def is_record(line: ColumnOrName = "line") -> Column:
    """Return true for non-blank lines, using the same rule as Spark's CSV reader."""
    return as_column(line).rlike(r"[^\x00-\x20]")


def get_file_arrival_times(lines: DataFrame) -> DataFrame:
    """Return each ``file_id`` with its ``arrival``, the latest arrival time of its lines."""
    return lines.groupBy("file_id").agg(F.max("arrived_at").alias("arrival"))


def split_by_arrival(lines: DataFrame, cutoff: Column | None = None) -> list[DataFrame]:
    """Split lines by file arrival time: before ``cutoff``, then at or after it.

    The cutoff defaults to the median file arrival time.
    """
    arrivals = get_file_arrival_times(lines)
    if cutoff is None:
        cutoff = arrivals.agg(percentile_approx("arrival", 0.5)).scalar()
    # The median is approximate, so materialize the flag to keep both splits consistent.
    file_flags = materialize(
        arrivals.withColumn("early", col("arrival") < cutoff), "arrivals"
    )
    is_early = col("early")
    return [
        null_safe_join(lines, file_flags.filter(cond), ["file_id"], "left_semi")
        for cond in (is_early, ~is_early)
    ]


def with_file_aggregate(lines: DataFrame, agg_expr: Column) -> DataFrame:
    """Compute an aggregate per file and join it back to the file's lines.

    Materializing the aggregate first avoids shuffling the lines unless there are very many files.
    """
    file_aggregates = materialize(lines.groupBy("file_id").agg(agg_expr), "file-values")
    return lines.join(file_aggregates, "file_id")


def with_first_record_line(lines: DataFrame) -> DataFrame:
    """Add ``first_record_line``, the number of the file's first non-blank line."""
    first_line_no = F.min(when(is_record(), col("line_no")))
    return with_file_aggregate(lines, first_line_no.alias("first_record_line"))


def split_fields(lines: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Drop blank lines and headers, and add each remaining line's fields as string columns."""
    if csv_format.multi_line:
        raise ValueError("Records that span lines cannot be checked line by line")
    # Strip a byte order mark (BOM) at the start of a file, as Spark's file readers do.
    has_bom = (col("line_no") == 1) & col("line").startswith("\ufeff")
    line_without_bom = when(has_bom, substr("line", lit(2))).otherwise(col("line"))
    records = lines.filter(is_record(line_without_bom))
    if csv_format.header_lines:
        is_after_header = col("line_no") > col("first_record_line")
        records = (
            with_first_record_line(records)
            .filter(is_after_header)
            .drop("first_record_line")
        )
    return with_csv_fields(records, line_without_bom, csv_format)


def duplicate_files(lines: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Map each file to the earliest-arriving file with the same content, and flag duplicates.

    Files are compared only if their ``scope`` columns match. To avoid collecting a whole file in
    one task, each line is hashed with SHA-256 along with its position in the file, and the sums of
    those hashes form the file's fingerprint.
    """
    file_keys = [*scope, "file_id"]
    line_hash = unhex(sha2("line", 256)).alias("hash")
    hashed = lines.select(*file_keys, "line_no", "arrived_at", line_hash)
    numbered = SkewSafeWindow(
        file_keys, ["line_no"], running_sums={"place": lit(1)}
    ).over(hashed)
    digest = sha2(concat("hash", col("place").cast("string").cast("binary")), 256)
    lane_sums = (
        F.sum(
            conv(substring("digest", start, _LANE_DIGITS), 16, 10).cast("decimal(28)")
        )
        for start in range(1, _DIGEST_LANES * _LANE_DIGITS, _LANE_DIGITS)
    )
    fingerprints = materialize(
        numbered.withColumn("digest", digest)
        .groupBy(*file_keys)
        .agg(
            concat_ws(":", *lane_sums).alias("content"),
            F.max("arrived_at").alias("arrival"),
        ),
        "fingerprints",
    )
    originals = fingerprints.groupBy(*scope, "content").agg(
        F.min(struct("arrival", "file_id"))["file_id"].alias("original_file_id")
    )
    return null_safe_join(fingerprints, originals, [*scope, "content"]).select(
        *file_keys,
        "original_file_id",
        (col("file_id") != col("original_file_id")).alias("is_copy")
    )
