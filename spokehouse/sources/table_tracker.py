"""Incrementally read the rows that ordinary inserts add to a catalog table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from spokehouse import folders
from spokehouse.folders import FileInfo
from spokehouse.sources import catalog
from spokehouse.sources.file_lists import FileBatchAssigner


class TableTracker:
    """Tracks which data files of a table a consumer has processed, in ``checkpoint_dir``.

    A new checkpoint skips the table's existing rows, and later trackers resume from it. Trackers
    are independent of writers and of each other. Only inserts are tracked: rows rewritten by an
    overwrite appear as inserts, and deletes are not captured.
    """

    def __init__(self, spark: SparkSession, table_name: str, checkpoint_dir: str):
        metadata = catalog.describe_table(spark, table_name)
        self._spark = spark
        self._table = table_name
        self._format = metadata["provider"]
        self._location = metadata["location"]
        self._batches = FileBatchAssigner(spark, checkpoint_dir)
        self._batches.start_after(self._files())

    def pending(self) -> DataFrame:
        """Return the inserted rows not yet consumed, without advancing the checkpoint."""
        return self._rows(self._batches.pending(self._files()))

    def consume(self, process_batch: Callable[[DataFrame, int], object]) -> None:
        """Pass the pending rows, if any, to ``process_batch`` along with a batch ID.

        A failed batch is replayed with the same rows and batch ID.
        """
        for batch_id, files in self._batches.deal(self._files()):
            process_batch(self._rows(files), batch_id)

    def _files(self) -> list[FileInfo]:
        return folders.list_files_recursive(self._spark, self._location)

    def _rows(self, files: Sequence[FileInfo]) -> DataFrame:
        paths = [folders.without_wildcards(file.path) for file in files]
        schema = self._spark.table(self._table).schema
        return self._spark.read.load(
            paths, self._format, schema, basePath=self._location
        )
