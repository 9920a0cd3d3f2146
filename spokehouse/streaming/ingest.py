"""Load staged CSV files into tables, processing each file exactly once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    substring_index,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from spokehouse.folders import FileInfo
from spokehouse.functions.csv_fields import TOO_FEW, TOO_MANY
from spokehouse.operators.keyed import broadcast_if_small
from spokehouse.operators.validation import (
    SKIPPED,
    convert_fields,
    file_outcome_columns,
)
from spokehouse.schemas import NUMBER, TEXT, columns, concat_schemas
from spokehouse.sources.batch_table import BatchTable
from spokehouse.sources.catalog import register_external_table
from spokehouse.sources.file_lists import FileBatchAssigner
from spokehouse.sources.stage import Stage, staged_file_of
from spokehouse.streaming.job import ParquetAppendJob, StreamJob

_COUNT_COLUMNS = (
    "size_bytes",
    "rows_parsed",
    "rows_loaded",
    "bad_lines",
    "short_rows",
    "long_rows",
)
_FILE_OUTCOMES_SCHEMA = columns(
    file=TEXT, status=TEXT, **dict.fromkeys(_COUNT_COLUMNS, NUMBER)
)


class BulkLoad:
    """Appends staged files to a typed table, skipping any file that contains an invalid record.

    Each listed file is processed once and gets exactly one row in ``outcomes``, even if it is
    empty. To retry a skipped file, stage a corrected copy under a new name. ``max_batch_bytes``
    splits a backlog into batches of whole files. ``with_file`` adds a ``file`` column with each
    row's source file.
    """

    def __init__(
        self,
        stage: Stage,
        job_dir: str,
        table_name: str,
        max_batch_bytes: int | None = None,
        with_file: bool = False,
    ):
        self.spark = stage.spark
        self.table_name = table_name
        schema = concat_schemas(
            stage.format.schema, columns(file=TEXT) if with_file else columns()
        )
        self.rows = BatchTable(self.spark, f"{job_dir}/rows", schema)
        self.outcomes = BatchTable(
            self.spark, f"{job_dir}/outcomes", _FILE_OUTCOMES_SCHEMA
        )
        self.rows.publish(table_name)
        self._stage = stage
        self._folder = job_dir
        self._batches = FileBatchAssigner(self.spark, f"{job_dir}/files")
        self._max_batch_bytes = max_batch_bytes

    def run(self) -> None:
        """Load the files staged since the last run. An idle run writes nothing."""
        if self.outcomes.next_batch_id() > self._batches.next_batch_id():
            # Batch IDs would reset, and the tables would skip new batches as replays.
            raise FileNotFoundError(
                f"{self._folder}/files is gone; restore it or start anew"
            )
        listing = self._stage.listing()
        for batch_id, files in self._batches.deal(
            listing, self._max_batch_bytes, staged_file_of
        ):
            self.load(files, batch_id)

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Run in the background at the given trigger interval, at most once per second."""
        rate_writer = self.spark.readStream.format("rate").load().writeStream
        scheduled_writer = rate_writer.foreachBatch(lambda *_: self.run()).trigger(
            processingTime=every
        )
        return scheduled_writer.option(
            "checkpointLocation", f"{self._folder}/clock"
        ).start()

    def audit(self) -> DataFrame:
        """Return each staged file's load outcome and its actual row count in the target table.

        Files without records are 'EMPTY', and unprocessed files are 'PENDING'. Requires
        ``with_file=True``.
        """
        row_counts_df = (
            self.spark.table(self.table_name)
            .groupBy("file")
            .agg(count("*").alias("landed"))
        )
        outcomes_df = self.outcomes.read().drop("size_bytes")
        status = when(col("rows_parsed") == 0, "EMPTY").otherwise(col("status"))
        files_df = (
            self._stage.files()
            .join(outcomes_df, "file", "left")
            .join(row_counts_df, "file", "left")
        )
        return files_df.select(
            substring_index("file", "/", -1).alias("file_name"),
            "size_bytes",
            coalesce(status, lit("PENDING")).alias("status"),
            "rows_parsed",
            "short_rows",
            "long_rows",
            zeroifnull("landed").alias("rows_loaded"),
        )

    def load(self, files: Sequence[FileInfo], batch_id: int) -> DataFrame:
        """Validate files in one pass, load the valid ones in a second, and return the loaded rows.

        Rows are loaded without a shuffle if the list of skipped files is small enough to broadcast.
        """
        records_df = convert_fields(self._stage.read(files), self._stage.format.schema)
        error = col("error_column")
        # Add a metadata row (non-null size) per file so files without records also get an outcome.
        outcomes_df = (
            records_df.select("file", error)
            .unionByName(self._stage.files(files), allowMissingColumns=True)
            .groupBy("file")
            .agg(
                *file_outcome_columns(count_if(isnull("size_bytes")), count(error)),
                F.max("size_bytes").alias("size_bytes"),
                count_if(error == TOO_FEW).alias("short_rows"),
                count_if(error == TOO_MANY).alias("long_rows"),
            )
        )
        skipped_df = self.outcomes.write(outcomes_df, batch_id).filter(
            col("status") == SKIPPED
        )
        valid_df = records_df.join(
            broadcast_if_small(skipped_df.select("file")), "file", "left_anti"
        )
        return self.rows.write(valid_df, batch_id)


class LandingIngest(ParquetAppendJob):
    """Appends records from arriving files to a landing table as strings, without validation."""

    def __init__(self, stage: Stage, job_dir: str, table_name: str):
        super().__init__(stage.watch().drop("file"), job_dir)
        self.table_name = table_name
        register_external_table(self.spark, table_name, self.path, self.source.schema)

    def run(self) -> None:
        super().run()
        self.spark.catalog.refreshTable(self.table_name)


class IngestLedger:
    """Tracks which staged files a job has ingested and which are still pending."""

    def __init__(self, stage: Stage, job: StreamJob):
        self._stage = stage
        self._job = job
        self._loaded = BatchTable(job.spark, f"{job.folder}/ledger", columns(file=TEXT))

    def run(self) -> None:
        """Run the job and record the ingested files.

        Files are listed before the run and recorded after it, so the ledger includes files without
        records and never contains a file that was not loaded. Files that Spark's file source treats
        as hidden stay pending until they are renamed.
        """
        visible_files_df = self._stage.files(
            list(filter(self._stage.is_watched, self._stage.listing()))
        )
        self._job.run()
        new_files_df = visible_files_df.join(self._loaded.read(), "file", "left_anti")
        if not new_files_df.isEmpty():
            self._loaded.write(new_files_df, self._loaded.next_batch_id())

    def files(self) -> DataFrame:
        """Return the staged files with their ``status``: 'loaded' or 'pending'."""
        loaded_df = self._loaded.read().withColumn("status", lit("loaded"))
        return (
            self._stage.files()
            .join(loaded_df, "file", "left")
            .fillna({"status": "pending"})
        )


def summarize_backlog(
    files_df: DataFrame, arrival_col: str = "modified_at"
) -> DataFrame:
    """Aggregate ``IngestLedger.files`` into two rows, 'loaded' and 'pending'."""

    def summarize_status(status: str) -> Column:
        has_status = col("status") == status
        return struct(
            lit(status).alias("status"),
            count_if(has_status).alias("file_count"),
            zeroifnull(F.sum(when(has_status, col("size_bytes")))).alias("size_bytes"),
            F.min(when(has_status, col(arrival_col))).alias("oldest_arrival"),
        )

    summary_df = files_df.agg(
        array(summarize_status("loaded"), summarize_status("pending")).alias("both")
    )
    return summary_df.select(inline("both"))
