"""Staging directories for CSV files awaiting ingestion.

A staged file is either a plain file or a directory of numbered chunks (``<file>/piece=N/...``).
Chunking lets multiple tasks write one very large file in parallel. The chunks arrive together and
are listed, read and skipped as a single logical file.

All files are included regardless of name or size, except Hadoop marker files and temporary
directories. Producers should write to ``_incoming`` and rename each file once it is complete.
"""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    substring_index,
    timestamp_millis,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from spokehouse import folders
from spokehouse.csv_format import CsvFormat
from spokehouse.folders import FileInfo
from spokehouse.functions.csv_fields import with_csv_fields
from spokehouse.operators.lines import is_record, with_first_record_line
from spokehouse.operators.sequences import SkewSafeWindow
from spokehouse.schemas import TIME
from spokehouse.session import get_fixed_partition_count
from spokehouse.sources.file_lists import (
    FILE_PATH,
    create_files_df,
    read_files,
    source_file_path,
)

LINES_PER_CHUNK = 100_000

# By default a stream ignores files that are a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_CHUNK_PATH_MARKER = "/piece="
# Readers treat a file's first line specially (header, byte order mark), so every chunk after the
# first starts with this sentinel line, which is not part of the data.
_CONTINUATION_MARKER = "continued_7f3a9c1e5b2d4068a1f4c7e09d3b6258"
_IGNORED_PATH_PATTERN = re.compile(
    r"_incoming|_temporary|_SUCCESS|_spark_metadata|\..*\.crc|.*\._COPYING_"
)

# Make Spark's CSV reader return raw lines after the header. This works because a line never
# contains a line feed.
_RAW_LINE_CSV_OPTIONS = {
    "sep": f"\n{_CONTINUATION_MARKER}",
    "quote": "\n",
    "escape": "\n",
    "nullValue": "",
}


def uploaded_file_id(file_col: str = "file") -> Column:
    """Extract the ``file_id`` from a path written by ``Stage.upload``; null for other files."""
    return substring_index(file_col, "/file_id=", -1).try_cast("bigint")


def staged_file_of(path: str) -> str:
    """Return the staged file's path, stripping any chunk suffix."""
    return path.partition(_CHUNK_PATH_MARKER)[0]


def assign_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add file IDs and line numbers to a ``Stage.watch_lines`` batch to match ``Stage.lines``."""
    # Multiple tasks may read one file, but each reads its own block in order.
    indexed_df = lines_df.withColumn("row", monotonically_increasing_id())
    line_window = SkewSafeWindow(
        ["file"], ["piece", "block", "row"], running_sums={"line_no": lit(1)}
    )
    file_id = coalesce(uploaded_file_id(), xxhash64("file")).alias("file_id")
    return line_window.over(indexed_df).select(
        file_id, "line_no", "arrived_at", "line", "file"
    )


class Stage:
    """An existing staging directory of CSV files that share one format."""

    def __init__(self, spark: SparkSession, path: str, csv_format: CsvFormat):
        if _CHUNK_PATH_MARKER in path:
            raise ValueError(f"A stage cannot lie inside a piece of a file: {path}")
        self.spark = spark
        self.path = folders.require_path(spark, path)
        self.format = csv_format

    @classmethod
    def create(cls, spark: SparkSession, path: str, csv_format: CsvFormat) -> "Stage":
        """Return a stage, creating its directory if it does not exist."""
        folders.create(spark, path)
        return cls(spark, path, csv_format)

    def upload(
        self, lines_df: DataFrame, lines_per_piece: int = LINES_PER_CHUNK
    ) -> None:
        """Write the lines as one staged file per ``file_id``, with LF line endings.

        Files are written to a hidden directory and committed with a single rename, so a load sees
        all of them or none.
        """
        first_line = lit(1)
        if self.format.header_lines:
            lines_df = with_first_record_line(lines_df)
            first_line = coalesce("first_record_line", first_line)
        chunk_no = greatest(
            floor((col("line_no") - first_line) / lines_per_piece), lit(0)
        )
        chunk_window = Window.partitionBy("file_id", "piece").orderBy("line_no")
        marker = when(
            (col("piece") > 0) & (row_number().over(chunk_window) == 1),
            _CONTINUATION_MARKER,
        )
        upload_id = uuid.uuid4().hex
        # File creation is the bottleneck even for small files, so partitions must not be coalesced.
        (
            lines_df.withColumn("piece", chunk_no)
            .repartition(get_fixed_partition_count(self.spark), "file_id", "piece")
            .withColumn("line", concat_ws("\n", marker, "line"))
            .sortWithinPartitions("file_id", "piece", "line_no")
            .select("file_id", "piece", "line")
            .write.partitionBy("file_id", "piece")
            .text(
                f"{self.path}/_incoming/{upload_id}", compression="none", lineSep="\n"
            )
        )
        folders.move(
            self.spark, f"{self.path}/_incoming/{upload_id}", f"{self.path}/{upload_id}"
        )

    def listing(self) -> list[FileInfo]:
        """List the plain files and chunks currently in the stage."""
        return folders.list_files_recursive(
            self.spark, self.path, skip=_IGNORED_PATH_PATTERN.fullmatch
        )

    def files(self, listing: Sequence[FileInfo] | None = None) -> DataFrame:
        """Return ``file``, ``size_bytes`` and ``modified_at`` per staged file without opening it."""
        listing_df = create_files_df(
            self.spark, self.listing() if listing is None else listing
        )
        marker_bytes = when(
            _chunk_number("path") > 0, len(_CONTINUATION_MARKER) + 1
        ).otherwise(0)
        return listing_df.groupBy(_staged_file_path("path")).agg(
            F.sum(col("size") - marker_bytes).alias("size_bytes"),
            timestamp_millis(F.max("modified")).alias("modified_at"),
        )

    def lines(self) -> DataFrame:
        """Read every line with its ``file`` for line-level validation; the inverse of ``upload``.

        Files not written by ``upload`` use a hash of their path as the ``file_id``.
        ``arrived_at`` is the file's modification time in the session time zone.
        """
        text_df = read_files(
            self.spark, lambda: self._as_text(self.spark.read), self.listing()
        )
        return assign_line_numbers(_extract_line_positions(text_df))

    def read(self, listing: Sequence[FileInfo] | None = None) -> DataFrame:
        """Read records from the listed files (default: all) as ``file`` plus string fields."""
        files = self.listing() if listing is None else listing
        return self._records(
            read_files(self.spark, lambda: self._reader(self.spark.read), files)
        )

    def watch(self, max_batch_bytes: int | None = None) -> DataFrame:
        """Stream records from arriving files, with the same columns as ``read``.

        Spark's file source ignores names that start with ``_`` or a dot. ``max_batch_bytes`` spreads
        a backlog over several micro-batches, which may split a file's chunks across batches.
        """
        rate_limit_options = (
            {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
        )
        return self._records(
            self._stream(
                self._reader(self.spark.readStream).options(**rate_limit_options)
            )
        )

    def is_watched(self, file: FileInfo) -> bool:
        """Return whether a listed file is visible to streaming reads."""
        return not any(
            map(folders.is_hidden, file.path.removeprefix(self.path).split("/"))
        )

    def watch_lines(self) -> DataFrame:
        """Stream lines from arriving files. Apply ``assign_line_numbers`` to each micro-batch."""
        return _extract_line_positions(
            self._stream(self._as_text(self.spark.readStream))
        )

    def _stream(self, reader: DataStreamReader) -> DataFrame:
        stream_df = reader.options(
            **UNLIMITED_FILE_AGE_OPTIONS, recursiveFileLookup=True
        ).load(self.path)
        return stream_df.select("*", "_metadata", source_file_path().alias(FILE_PATH))

    def _as_text(self, reader: DataFrameReader | DataStreamReader):
        line_sep_options = (
            {"lineSep": self.format.line_end} if self.format.line_end else {}
        )
        return reader.format("text").schema("line string").options(**line_sep_options)

    def _reader(self, reader: DataFrameReader | DataStreamReader):
        """Configure a reader for raw lines after the header, or fields of multi-line records."""
        if not self.format.header_lines and not self.format.multi_line:
            return self._as_text(reader)
        reader = reader.format("csv").options(**self.format.reader_options)
        if self.format.multi_line:
            return reader.schema(self.format.text_schema)
        return reader.schema("line string").options(**_RAW_LINE_CSV_OPTIONS)

    def _records(self, raw_df: DataFrame) -> DataFrame:
        data_cols = raw_df.drop("_metadata", FILE_PATH).columns
        filtered_df = raw_df.filter(~raw_df[0].eqNullSafe(_CONTINUATION_MARKER))
        rows_df = filtered_df.select(_staged_file_path(FILE_PATH), *data_cols)
        if self.format.multi_line:
            return rows_df
        lines_df = rows_df.filter(is_record()).withColumnRenamed("line", "_line")
        return with_csv_fields(lines_df, col("_line"), self.format).drop("_line")


def _extract_line_positions(text_df: DataFrame) -> DataFrame:
    return text_df.filter(col("line") != _CONTINUATION_MARKER).select(
        _staged_file_path(FILE_PATH),
        _chunk_number(FILE_PATH).alias("piece"),
        col("_metadata.file_block_start").alias("block"),
        col("_metadata.file_modification_time").cast(TIME).alias("arrived_at"),
        "line",
    )


def _staged_file_path(path_col: str) -> Column:
    return substring_index(path_col, _CHUNK_PATH_MARKER, 1).alias("file")


def _chunk_number(path_col: str) -> Column:
    """Extract the chunk number from a path; null for a plain file."""
    return substring_index(
        substring_index(path_col, _CHUNK_PATH_MARKER, -1), "/", 1
    ).try_cast("bigint")
